SELECT * FROM ${window_receipts}
