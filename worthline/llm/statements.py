"""Reference DuckDB queries that the tests use to validate some of the corpus reports."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 10) AS size
    FROM split WHERE side = 'item' AND len(words) > 0
), item_windows AS (
    SELECT id AS item_id, unnest([
        array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS passage
    FROM items
), document_windows AS (
    SELECT id, size, unnest([
        {'start': i, 'passage': array_to_string(words[i : i + size - 1], ' ')}
        FOR i IN range(1, len(words) - size + 2)
    ], recursive := true)
    FROM split, (SELECT DISTINCT size FROM items)
    WHERE side = 'document'
), hit_words AS (
    SELECT id, item_id, unnest(range(start, start + size)) AS place
    FROM document_windows JOIN item_windows USING (passage)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS found
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    found IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE side = 'document'
"""

TEXT_MEASUREMENTS_SQL = r"""
WITH split AS (
    SELECT doc_id, content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS content FROM documents)
), passages AS (
    SELECT doc_id, unnest([
        {'start': i, 'passage': array_to_string(words[i : i + 4], ' ')}
        FOR i IN range(1, len(words) - 3)
    ], recursive := true)
    FROM split
), repeated AS (
    SELECT doc_id, start FROM passages QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_places
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_places, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
