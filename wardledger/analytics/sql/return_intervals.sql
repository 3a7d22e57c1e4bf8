WITH intervals AS (
    SELECT patient_id, (day - lag(day) OVER (PARTITION BY patient_id ORDER BY day))::INT AS gap
    FROM ${visit_days}
)
SELECT age_category, gender, count(DISTINCT patient_id) AS patients, count(*) AS gaps, avg(gap) AS mean_days,
       list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_days,
       list(gap ORDER BY gap)[(count(*) * 9 + 9) // 10] AS p90_days,
       count(*) FILTER (gap <= 30) AS gaps_within_30_days
FROM intervals JOIN ${known_patients} USING (patient_id)
WHERE gap IS NOT NULL
GROUP BY age_category, gender
