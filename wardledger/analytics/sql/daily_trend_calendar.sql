WITH takings AS ${stream_daily_revenue}, figures AS (
    SELECT report_date AS calendar_date,
           (SELECT count(*) FROM patient WHERE date_created::DATE = report_date) AS registrations,
           (SELECT count(*) FROM ${visit_days}
            WHERE day = report_date AND receipts > 1) AS returning_patients,
           (SELECT coalesce(sum(total_collected), 0)
            FROM takings WHERE transaction_date = report_date) AS billed,
           (SELECT coalesce(sum(total_collected), 0) FROM takings
            WHERE transaction_date BETWEEN report_date - 6 AND report_date) AS billed_7_days,
           (SELECT coalesce(sum(total_collected), 0)
            FROM takings WHERE transaction_date = report_date - 7) AS week_ago
    FROM ${past_year}
)
SELECT calendar_date, registrations, returning_patients, registrations + returning_patients AS total_visits,
       billed, billed_7_days, billed - week_ago AS change_on_week
FROM figures
