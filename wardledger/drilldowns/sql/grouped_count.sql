SELECT date_created::DATE AS day, count(*) AS total_registrations FROM patient GROUP BY ALL
