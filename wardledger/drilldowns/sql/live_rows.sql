SELECT * FROM order_entries WHERE voided = 0
