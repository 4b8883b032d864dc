WITH fields AS (
  SELECT family,
         regexp_replace(regexp_replace(tipo, '[\r\n]', ' ', 'g'), '[^\x00-\xFF]', '?', 'g') AS name,
         [strftime(data_vencimento, '%d/%m/%Y'), strftime(data_base, '%d/%m/%Y')] AS dates,
         list_transform(
           [compramanha, vendamanha, pucompramanha, puvendamanha, pubasemanha],
           lambda x: replace(try_cast(x::VARCHAR AS DECIMAL(38, 2))::VARCHAR, '.', ',')) AS numbers
  FROM $silver_build
)
SELECT family,
       array_to_string(list_transform(
         [if(regexp_matches(name, '[;"]'), '"' || replace(name, '"', '""') || '"', name)]
           || dates || numbers,
         lambda field: coalesce(field, '')), ';') AS line_text
FROM fields
