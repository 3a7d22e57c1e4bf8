SELECT * FROM ${service_reconciliation}
