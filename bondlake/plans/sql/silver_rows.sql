FROM $decoded_records WHERE seq IN (SELECT seq FROM $valid_records WHERE recency = 1)
