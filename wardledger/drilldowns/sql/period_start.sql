SELECT *, date_trunc('year', date_created)::DATE AS year_start,
       date_trunc('month', date_created)::DATE AS month_start,
       date_trunc('week', date_created)::DATE AS week_start
FROM patient
