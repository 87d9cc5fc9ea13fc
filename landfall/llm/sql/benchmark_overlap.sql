WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, words[place:place + 9] AS phrase
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place
        FROM texts WHERE doc_id IS NULL AND len(words) > 0
    )
), stretches AS (
    SELECT doc_id, place, word, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts WHERE doc_id IS NOT NULL
    )
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM stretches JOIN windows ON word = phrase[1] AND ahead[1:size] = phrase
), found AS (
    SELECT
        doc_id,
        count(DISTINCT hit) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
