-- The live order lines of known services.
SELECT line.*, name AS service_name FROM order_entries line JOIN services USING (service_id) WHERE voided = 0
