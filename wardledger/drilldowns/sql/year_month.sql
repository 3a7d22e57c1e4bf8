SELECT year(date_created)::INT AS year, month(date_created)::INT AS month, count(*) AS registrations
FROM patient
GROUP BY ALL
