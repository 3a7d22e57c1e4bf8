-- Every person with their age on the report date and its three bands.
SELECT person_id AS patient_id, gender, age,
       coalesce(['Under 5', '5-9', '10-14', '15-19', '20-24'][age // 5 + 1], 'Other') AS five_year_band,
       CASE WHEN age IS NULL OR age = 5 THEN 'Unknown' WHEN age > 50 THEN 'Above 50'
           WHEN age > 35 THEN '36-50'
            WHEN age > 17 THEN '18-35' WHEN age > 5 THEN '6-17' ELSE 'Under 5' END AS life_stage,
       CASE WHEN age <= 4 THEN 'under_five' WHEN age <= 12 THEN 'under_thirteen'
           ELSE 'adult' END AS age_category
FROM (
    SELECT *, if(birthdate > DATE '2024-02-14', 0,
           (20240214 - strftime(birthdate, '%Y%m%d')::INT) // 10000) AS age
    FROM person
)
