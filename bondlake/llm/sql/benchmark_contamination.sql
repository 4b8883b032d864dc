WITH texts AS (
  SELECT doc_id, item, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text FROM documents
        UNION ALL BY NAME SELECT item_id::VARCHAR AS item, text FROM benchmark)
), windows AS (
  SELECT item, least(len(words), 13) AS width,
    unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS run
  FROM texts WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
  SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
    unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
  FROM texts, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS place
        FROM runs JOIN windows USING (run))
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(items, '')) AS items_sha256,
  coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
