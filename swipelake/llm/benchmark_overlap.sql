WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text, true FROM benchmark
), split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), runs AS (
    SELECT doc_id, item_id, is_item, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda first: {'first': first, 'spelling': array_to_string(words[first : first + width - 1], ' ')}
    ), recursive := true)
    FROM split, (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0)
    WHERE NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT document.doc_id, item.item_id, unnest(range(document.first, document.first + document.width)) AS word
    FROM runs AS document JOIN runs AS item USING (spelling)
    WHERE item.is_item AND NOT document.is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
