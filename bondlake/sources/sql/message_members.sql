-- The top-level members of every distinct message that is a JSON object.
WITH names AS (
  SELECT *, unnest(json_keys(document)) AS field_name FROM $distinct_messages
)
SELECT * EXCLUDE (payload, document),
       json_extract_string(document, '/' || field_name) AS token,
       CASE json_type(document, '/' || field_name)
         WHEN 'NULL' THEN NULL
         WHEN 'VARCHAR' THEN 'string'
         WHEN 'OBJECT' THEN 'struct'
         WHEN 'ARRAY' THEN 'array'
         WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'DOUBLE' THEN 'double'
         ELSE if(try_cast(token AS BIGINT) IS NULL, 'double', 'bigint')
       END AS found,
       declared,
       found <> declared AND NOT (found = 'bigint' AND declared = 'double') AS mistyped
FROM names LEFT JOIN $declared_fields USING (field_name)
