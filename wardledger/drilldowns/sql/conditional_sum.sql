SELECT patient_id, count(*) FILTER (full_price >= 1000) AS paying_lines,
       count(*) FILTER (full_price = 0) AS free_lines
FROM order_entries
GROUP BY ALL
