SELECT patient_id, service_id, order_date, amount_paid, gender, age
FROM ${live_rows} JOIN ${known_patients} USING (patient_id)
