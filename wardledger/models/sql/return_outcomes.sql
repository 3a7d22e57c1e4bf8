-- The patients whose return is predicted, whether they came, and when they were last seen before.
SELECT patient_id, bool_or(payment_stamp::DATE BETWEEN '2024-01-15' AND '2024-02-14') AS returned,
       epoch(max(payment_stamp) FILTER (payment_stamp < '2024-01-15')) AS last_seen
FROM receipts
WHERE patient_id IS NOT NULL
GROUP BY patient_id
HAVING last_seen IS NOT NULL
