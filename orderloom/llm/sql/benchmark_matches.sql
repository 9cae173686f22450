WITH terms AS MATERIALIZED (
    SELECT doc_id, item_id, is_item, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark
    )
), lengths AS (
    SELECT doc_id, 50 + 50 * count(*) * count(*) OVER () // sum(count(*)) OVER () AS norm
    FROM terms WHERE NOT is_item GROUP BY doc_id
), entries AS (
    SELECT doc_id, term, count(*) AS occurrences,
        floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
            AS weight
    FROM terms WHERE NOT is_item GROUP BY doc_id, term
), scores AS (
    SELECT item_id, doc_id,
        sum(weight * (1000000000 * occurrences // (1000 * occurrences + 20 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE is_item) JOIN entries USING (term) JOIN lengths USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
