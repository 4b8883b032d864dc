SELECT topic, field_name,
       CASE WHEN count(DISTINCT found) = 1 THEN any_value(found)
            WHEN bool_and(found IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) AS present_count, count(*) FILTER (found IS NULL) AS null_count
FROM $message_members
GROUP BY topic, field_name
