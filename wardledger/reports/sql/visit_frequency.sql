SELECT number_of_visits, count(patient_id) AS number_of_patients
FROM (SELECT patient_id, count(*) AS number_of_visits FROM ${window_receipts} GROUP BY ALL)
WHERE number_of_visits >= 2
GROUP BY ALL
ORDER BY ALL
