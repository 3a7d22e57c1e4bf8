SELECT count(*) AS all_lines, count(*) FILTER (voided = 0) AS live_lines,
       count(*) FILTER (full_price >= 1000) AS paying_lines, count(*) FILTER (full_price = 0) AS free_lines,
       count(*) FILTER (amount_paid < full_price) AS underpaid_lines
FROM order_entries
