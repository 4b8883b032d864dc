WITH funnel AS (
  SELECT family, sum(raw_rows)::BIGINT AS bronze_rows, sum(invalid_rows)::BIGINT AS invalid_rows,
         sum(removed_rows)::BIGINT AS removed_rows, sum(final_rows)::BIGINT AS silver_rows,
         count(*) FILTER (final_rows > 0) AS gold_rows
  FROM $quality_funnel
  GROUP BY family
), leaders AS (
  SELECT family, tipo AS top_tipo, media_pucompramanha AS top_mean_price
  FROM $gold_build
  QUALIFY row_number() OVER (PARTITION BY family
                             ORDER BY media_pucompramanha DESC, tipo NULLS FIRST) = 1
)
FROM funnel LEFT JOIN leaders USING (family)
