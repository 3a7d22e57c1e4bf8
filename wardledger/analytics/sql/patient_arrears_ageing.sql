SELECT patient_id, count(*) AS unpaid_lines, sum(owed) AS total_owed,
       sum(if(days < 31, owed, 0)) AS owed_0_30, sum(if(days > 30 AND days < 61, owed, 0)) AS owed_31_60,
       sum(if(days > 60 AND days < 91, owed, 0)) AS owed_61_90, sum(if(days > 90, owed, 0)) AS owed_over_90,
       sum(if(days IS NULL, owed, 0)) AS owed_undated, min(order_date) AS oldest_order_date
FROM ${unpaid_lines}
GROUP BY ALL
