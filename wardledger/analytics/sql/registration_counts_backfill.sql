SELECT report_date,
       count(*) FILTER (day >= date_trunc('year', report_date)) AS this_year,
       count(*) FILTER (day >= date_trunc('month', report_date)) AS this_month,
       count(*) FILTER (day >= date_trunc('week', report_date)) AS this_week,
       count(*) FILTER (day = report_date) AS today
FROM ${past_year}
LEFT JOIN (SELECT date_created::DATE AS day FROM patient WHERE voided = 0) ON day <= report_date
GROUP BY report_date
