SELECT *, EXISTS (FROM $valid_records v
                  WHERE recency = 1 AND landed_at >= '2026-01-01'
                    AND v.family = g.family AND v.tipo IS NOT DISTINCT FROM g.tipo) AS refreshed
FROM $gold_build g
