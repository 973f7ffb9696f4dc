"""Brute-force DuckDB reference implementations of the exact queries. Document ids are assumed to be unique."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM words)"""


def _ngrams_sql(ngram_size: int) -> str:
    return f"""
    SELECT doc_id, place, n, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS phrase, word
    FROM placed"""


def _covered_by_repeat_sql(ngram_size: int) -> str:
    return f"bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS {ngram_size - 1} PRECEDING)"


NEAR_DUPLICATE_SIMILARITIES = f"""
WITH RECURSIVE {_WORDS_CTE},
grams AS (
    SELECT doc_id, phrase FROM ({_ngrams_sql(5)}) WHERE place = 1 OR place + 4 <= n
    UNION SELECT doc_id, text FROM words WHERE len(words) = 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams),
links AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.phrase = b.phrase AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING similarity >= 0.8
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, class_id, count(other) AS n_links, max(similarity) AS similarity
FROM (SELECT doc_id, min(origin) AS class_id FROM reached GROUP BY doc_id) LEFT JOIN links USING (doc_id)
GROUP BY doc_id, class_id
"""

NEAR_DUPLICATE_CLASSES = (
    f"SELECT doc_id, class_id, n_links FROM ({NEAR_DUPLICATE_SIMILARITIES})"
)

DOCUMENT_STATISTICS = rf"""
WITH {_WORDS_CTE},
judged AS (
    SELECT *, place + 2 <= n AND count(*) OVER (PARTITION BY doc_id, phrase) > 1 AS repeats FROM ({_ngrams_sql(3)})
),
repeated AS (
    SELECT doc_id, count(*) FILTER (covered) AS n_repeat_words
    FROM (SELECT doc_id, {_covered_by_repeat_sql(3)} AS covered FROM judged)
    GROUP BY doc_id
),
lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 50 OR 100 * repeated.n_repeat_words > 50 * len(words) AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE},
judged AS (
    SELECT *, place + 19 <= n AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
    FROM ({_ngrams_sql(20)})
),
marked AS (SELECT *, {_covered_by_repeat_sql(20)} AS removed FROM judged),
opened AS (SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows FROM marked)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    count(*) FILTER (removed AND NOT follows) AS n_repeats
FROM documents LEFT JOIN opened USING (doc_id)
GROUP BY doc_id
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
),
counted AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest(flatten([[words[i : i + k - 1] FOR i IN range(1, len(words) - k + 2)] FOR k IN [1, 2, 3]]))
            AS words
        FROM pieces)
    GROUP BY ALL
),
candidates AS MATERIALIZED (FROM counted WHERE len(words) > 1 AND f >= 10),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * c.f * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) c
    JOIN counted head ON head.lang = c.lang AND head.words = c.words[: cut]
    JOIN counted tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1 :]
    ANTI JOIN (SELECT lang, f, unnest([words[:2], words[2:]]) AS part FROM candidates WHERE len(words) = 3) longer
        ON longer.lang = c.lang AND longer.part = c.words AND 100 * longer.f >= 50 * c.f
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n,
    score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counted WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
