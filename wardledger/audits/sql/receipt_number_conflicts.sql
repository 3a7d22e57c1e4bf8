SELECT number AS receipt_number, count(*) AS receipt_rows, count(DISTINCT patient_id) AS patients,
       count(DISTINCT payment_stamp) AS payment_times, min(payment_stamp) AS first_stamp,
       max(payment_stamp) AS last_stamp,
       CASE WHEN payment_times > 1 THEN 'reused' WHEN patients > 1 THEN 'shared'
           ELSE 'repeated' END AS conflict_kind
FROM ${numbered_receipts}
GROUP BY number
HAVING receipt_rows > 1
