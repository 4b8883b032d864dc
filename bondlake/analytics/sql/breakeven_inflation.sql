WITH points AS $curve_points
SELECT data_base, i.data_vencimento AS ipca_maturity, p.data_vencimento AS pre_maturity,
       i.rate AS ipca_rate, p.rate AS pre_rate,
       100 * ((100 + p.rate) / nullif(100 + i.rate, 0) - 1) AS breakeven
FROM points i JOIN points p USING (data_base)
WHERE i.family = 'ipca' AND p.family = 'pre' AND abs(p.days_left - i.days_left) <= 183
QUALIFY row_number() OVER (PARTITION BY data_base, i.data_vencimento
                           ORDER BY abs(p.days_left - i.days_left), p.days_left) = 1
