SELECT day AS registration_date, total_registrations,
       count(*) FILTER (receipts > 1) AS total_returning_patients,
       total_registrations + total_returning_patients AS total_visits
FROM (SELECT date_created::DATE AS day, count(*) AS total_registrations
      FROM patient WHERE day IS NOT NULL GROUP BY ALL)
LEFT JOIN ${visit_days} USING (day)
GROUP BY day, total_registrations
