SELECT age_category, gender, count(DISTINCT patient_id) AS returning_patient_count
FROM (SELECT patient_id FROM ${window_receipts} QUALIFY count(*) OVER (PARTITION BY patient_id) >= 2)
JOIN ${known_patients} USING (patient_id)
GROUP BY ALL
ORDER BY age_category, gender NULLS FIRST
