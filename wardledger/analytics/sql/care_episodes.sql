WITH RECURSIVE days AS ${visit_days},
episodes (patient_id, episode_no, start_date) AS (
    SELECT patient_id, 1, min(day) FROM days GROUP BY patient_id
    UNION ALL
    SELECT patient_id, episode_no + 1, min(day) FROM episodes JOIN days USING (patient_id)
    WHERE day > start_date + 30 GROUP BY patient_id, episode_no
)
SELECT patient_id, episode_no, start_date, max(day) AS last_visit_date, count(*)::INT AS visit_days,
       sum(receipts)::BIGINT AS receipt_rows
FROM episodes JOIN days USING (patient_id)
WHERE day BETWEEN start_date AND start_date + 30
GROUP BY ALL
