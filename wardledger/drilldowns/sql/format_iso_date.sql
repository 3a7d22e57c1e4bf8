SELECT strftime(date_created, '%Y-%m-%d') AS day, count(*) AS total_registrations FROM patient GROUP BY ALL
