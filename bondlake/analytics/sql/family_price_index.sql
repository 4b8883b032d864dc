SELECT family, data_base, count(ratio) AS matched_bonds,
       coalesce(geomean(ratio), 1) AS daily_factor,
       100 * product(daily_factor) OVER (PARTITION BY family ORDER BY data_base) AS index_level
FROM $overnight_price_ratios
GROUP BY family, data_base
