SELECT dataset, record_id, reason, record FROM $judged_records WHERE reason IS NOT NULL
