WITH months AS (
  SELECT DISTINCT date_trunc('month', landed_at)::DATE AS snapshot_month FROM bronze_quotes
), grouped AS (
  SELECT {'snapshot_month': snapshot_month, 'family': family, 'tipo': tipo} AS grp, *
  FROM months JOIN $valid_records ON landed_at < snapshot_month + INTERVAL 1 MONTH
  QUALIFY recency = min(recency) OVER (PARTITION BY snapshot_month, key_no)
)
SELECT snapshot_month, family, tipo, total_registros, media_pucompramanha FROM $gold_measures
