FROM $readable_messages
