"""Sources and sinks: tables, file directories, workbooks, catalog trees, publishers and SQL databases."""
