SELECT * FROM ${window_receipts} QUALIFY count(patient_id) OVER (PARTITION BY patient_id) >= 2
