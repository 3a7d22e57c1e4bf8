WITH segments AS (
    SELECT patient_id, date_trunc('month', order_date)::DATE AS month_start,
           ['neither', 'paying', 'non_paying', 'both'][
               1 + max(if(full_price >= 1000, 1, 0)) + max(if(full_price = 0, 2, 0))] AS segment
    FROM order_entries WHERE patient_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY patient_id, month_start
)
SELECT now.month_start, now.segment, coalesce(later.segment, 'absent') AS next_segment, count(*) AS patients
FROM segments now
LEFT JOIN segments later
    ON later.patient_id = now.patient_id AND later.month_start = now.month_start + INTERVAL 1 MONTH
GROUP BY ALL
