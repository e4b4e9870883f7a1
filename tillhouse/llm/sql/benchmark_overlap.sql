WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i:i + 12], ' ')
            FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS passage
    FROM worded WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hit_words AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM passages JOIN windows USING (passage)
), hits AS (
    SELECT id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
