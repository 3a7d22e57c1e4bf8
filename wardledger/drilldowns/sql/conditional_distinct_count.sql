SELECT service_id, count(DISTINCT patient_id) FILTER (amount_paid < full_price) AS debtors
FROM ${live_rows}
GROUP BY ALL
