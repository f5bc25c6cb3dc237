"""DuckDB SQL reference implementations of selected text queries, used to verify results in tests."""

BYTE_BALANCED_SHARDS = r"""
WITH sized AS (SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents),
placed AS (
    SELECT *, sum(size) OVER (ORDER BY doc_id) - size AS byte_offset, sum(size) OVER () AS total
    FROM sized),
cut AS (SELECT *, ((2 * byte_offset + size) * 16 // (2 * total))::INT AS shard FROM placed)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot,
    byte_offset::BIGINT AS byte_offset
FROM cut
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda start: array_to_string(words[start:start + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.size + y.size - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
    count(*) AS group_size
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = r"""
WITH worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded
    WHERE kind = 'item' AND len(words) > 0),
windows AS (
    SELECT kind, id, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
        unnest(list_transform(generate_series(1, len(words) - width + 1),
            lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM worded, widths WHERE kind = 'document' OR width = least(len(words), 10)),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE d.kind = 'document' AND i.kind = 'item')
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE kind = 'document' GROUP BY id
"""
