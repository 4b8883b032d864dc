-- Each message once; `document` is its payload if that is a JSON object.
SELECT DISTINCT *, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS document
FROM topic_messages
