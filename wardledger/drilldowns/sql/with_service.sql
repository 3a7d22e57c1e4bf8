SELECT service_id, line.* EXCLUDE (service_id), name AS service_name
FROM order_entries line JOIN services USING (service_id)
