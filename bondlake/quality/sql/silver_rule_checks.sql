WITH checks AS (
  SELECT seq, unnest([
           if(tipo IS NULL OR data_vencimento IS NULL OR data_base IS NULL, 'missing_key', NULL),
           if(data_vencimento % 86400000 <> 0 OR data_base % 86400000 <> 0, 'off_midnight', NULL),
           if(compramanha IS NULL OR vendamanha IS NULL, 'missing_rate', NULL),
           if(len(list_filter(numbers, lambda x: NOT isfinite(x))) > 0, 'not_finite', NULL),
           if(isfinite(pucompramanha) AND pucompramanha <= 0
                OR isfinite(puvendamanha) AND puvendamanha <= 0, 'not_positive', NULL),
           if(isfinite(pucompramanha) AND isfinite(puvendamanha) AND puvendamanha > pucompramanha,
              'sell_above_buy', NULL)]) AS rule_name,
         family, tipo
  FROM $valid_records
  WHERE recency = 1
)
FROM checks WHERE rule_name IS NOT NULL
