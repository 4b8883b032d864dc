WITH grouped AS (SELECT {'family': family, 'tipo': tipo} AS grp, * FROM $silver_rows)
FROM $gold_measures
