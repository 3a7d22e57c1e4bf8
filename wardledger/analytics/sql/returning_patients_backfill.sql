WITH windows AS (
    SELECT report_date, patient_id, sum(receipts) AS receipts, sum(numbered) AS numbered
    FROM ${past_year} LEFT JOIN ${visit_days} ON day BETWEEN report_date - 30 AND report_date
    GROUP BY ALL
)
SELECT report_date, count(patient_id) AS active_patients, count(*) FILTER (receipts > 1) AS returning_by_rows,
       count(*) FILTER (numbered > 1) AS returning_by_numbers
FROM windows
GROUP BY ALL
