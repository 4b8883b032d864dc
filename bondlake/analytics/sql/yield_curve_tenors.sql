WITH brackets AS (
  SELECT family, data_base, tenor_years, tenor_years * 365 AS tenor_days,
         max(days_left) FILTER (days_left <= tenor_years * 365) AS low_days,
         arg_max(rate, days_left) FILTER (days_left <= tenor_years * 365) AS low_rate,
         min(days_left) FILTER (days_left >= tenor_years * 365) AS high_days,
         arg_min(rate, days_left) FILTER (days_left >= tenor_years * 365) AS high_rate
  FROM $curve_points, (VALUES (1), (2), (3), (5), (10), (20)) tenors(tenor_years)
  GROUP BY family, data_base, tenor_years
)
SELECT family, data_base, tenor_years,
       if(low_days = high_days, low_rate,
          low_rate + (high_rate - low_rate) * (tenor_days - low_days) / (high_days - low_days))
         AS tenor_rate
FROM brackets
WHERE low_days IS NOT NULL AND high_days IS NOT NULL
