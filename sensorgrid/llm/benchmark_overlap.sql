WITH texts AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item, text FROM documents
        UNION ALL
        SELECT NULL, item_id::VARCHAR, text FROM benchmark
    )
), words AS (
    SELECT doc_id, item, len(words) AS n, unnest(words) AS word,
        unnest(range(len(words))) AS place
    FROM texts
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), found AS (
    SELECT d.doc_id, i.item, unnest(range(d.place, d.place + len(i.run))) AS place
    FROM ahead d JOIN ahead i ON d.word = i.word
    WHERE d.item IS NULL AND i.item IS NOT NULL AND len(i.run) = least(i.n, 10)
        AND d.run[:len(i.run)] = i.run
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM found GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE item IS NULL
