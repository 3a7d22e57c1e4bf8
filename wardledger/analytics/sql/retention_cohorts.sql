WITH members AS (
    SELECT patient_id, date_trunc('month', date_created)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM patient WHERE voided = 0 AND date_created IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, payment_stamp)::INT AS months_since,
       count(DISTINCT patient_id) AS active_patients, cohort_size, active_patients / cohort_size AS retention
FROM members JOIN receipts USING (patient_id)
WHERE payment_stamp >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
