SELECT min(line.service_name) AS service_name, count(DISTINCT line.service_name) AS spellings,
       count(*) AS order_lines, sum(quantity)::BIGINT AS total_quantity, sum(amount_paid) AS total_amount_paid
FROM ${named_lines} line
GROUP BY lower(strip_accents(line.service_name))
