SELECT grouping(order_year, service_name, age_group, gender)::INT AS rolled_up,
       order_year, service_name, age_group, gender, count(*) AS order_lines,
       count(DISTINCT patient_id) AS patients,
       coalesce(sum(full_price), 0) AS total_billed, coalesce(sum(amount_paid), 0) AS total_paid
FROM (SELECT *, year(order_date)::INT AS order_year, life_stage AS age_group
      FROM ${named_lines} JOIN ${known_patients} USING (patient_id))
GROUP BY CUBE (order_year, service_name, age_group, gender)
HAVING order_lines > 0
