SELECT * EXCLUDE (service_id, service_name, total_quantity)
FROM ${reconciliation_totals} WHERE service_id IS NULL
