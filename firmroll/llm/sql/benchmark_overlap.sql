WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
starts AS (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM texts),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, words[start:start + 9] AS phrase
    FROM starts WHERE is_item AND start <= greatest(len(words) - 9, 1)
),
hits AS (
    SELECT id, item_id, unnest(range(start, start + width)) AS place
    FROM (
        SELECT id, start, width, words[start:start + width - 1] AS phrase
        FROM starts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
    ) JOIN windows USING (width, phrase)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
