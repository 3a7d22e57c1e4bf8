SELECT service_id, name, count(voided) AS order_lines
FROM services LEFT JOIN ${live_rows} USING (service_id)
GROUP BY ALL
