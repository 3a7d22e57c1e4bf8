-- Every live line paired with every live tariff of its service.
SELECT * FROM ${named_lines}
JOIN (SELECT service_id, price, price_type FROM service_prices WHERE voided = 0) USING (service_id)
