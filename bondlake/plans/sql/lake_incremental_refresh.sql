WITH runs(run_no, landed_before) AS (
  VALUES (1, TIMESTAMP '2026-01-01'), (2, '2026-01-15'), (3, 'infinity'), (4, 'infinity')
), merged AS (
  FROM runs JOIN $valid_records ON landed_at < landed_before
  QUALIFY recency = min(recency) OVER (PARTITION BY run_no, key_no)
), grouped AS (
  SELECT {'run_no': run_no, 'family': family, 'tipo': tipo} AS grp, * FROM merged
  WHERE run_no < 4 OR seq NOT IN (SELECT seq FROM $silver_delete_sync)
)
SELECT run_no,
       row_number() OVER (PARTITION BY run_no
         ORDER BY media_pucompramanha DESC, tipo NULLS FIRST, family) AS report_rank,
       family, tipo, total_registros, media_pucompramanha, media_taxacompra
FROM $gold_measures
