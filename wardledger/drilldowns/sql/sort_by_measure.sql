SELECT * FROM ${grouped_sum}
ORDER BY amount_paid DESC NULLS LAST, service_id NULLS FIRST
