SELECT DISTINCT * EXCLUDE (topic_partition, msg_offset) FROM $readable_messages
