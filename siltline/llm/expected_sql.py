"""DuckDB reference queries giving the expected results of corpus queries expressible in SQL."""

REPEATED_WORD_WINDOWS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM words
), starts AS (
    SELECT doc_id, word, place,
           place + 34 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS repeated
    FROM windows
), judged AS (
    SELECT doc_id, word, place, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

LEAKED_ITEMS = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT * FROM benchmark)
), words AS (
    SELECT doc_id, item_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, item_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, item_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n_words - 4, 1)
), items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS n_shingles
    FROM shingles WHERE item_id IS NOT NULL
)
SELECT doc_id, items.item_id, count(*) / n_shingles AS containment, count(*) AS n_shared, n_shingles
FROM shingles JOIN items USING (shingle) WHERE doc_id IS NOT NULL
GROUP BY doc_id, items.item_id, n_shingles HAVING containment >= 0.8
"""
