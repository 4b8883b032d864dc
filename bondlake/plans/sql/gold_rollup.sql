WITH grouped AS (
  SELECT {'grain': grain, 'family': if(depth >= 1, family, NULL),
          'tipo': if(depth >= 2, tipo, NULL),
          'data_vencimento': if(depth >= 3, data_vencimento, NULL)} AS grp, *
  FROM $silver_rows, (VALUES ('all', 0), ('family', 1), ('name', 2), ('bond', 3)) g(grain, depth)
)
FROM $gold_measures
