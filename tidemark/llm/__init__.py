"""Text corpus preparation for language model training: filtering, deduplication, scanning and tokenization.

Unless documented otherwise, operators take documents with `doc_id` and `text` columns and follow these rules:

- Null text is treated as empty, and text is never truncated.
- Reports have one row per input row, even for null or duplicate ids. Identical rows get identical results.
- Extra columns are never read, regardless of their names. Filters pass them through, and reports drop them.
- Empty input produces empty output with the usual schema.
"""
