SELECT * FROM ${service_reconciliation} headed (
    "Service ID", "Service Name", "Total Quantity", "Total Amount Paid", "Expected Total Amount Paid",
    "Patients With Outstanding Balance", "Total Amount Overdue"
)
