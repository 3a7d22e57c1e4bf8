-- The receipts of the report window.
SELECT * FROM receipts WHERE payment_stamp >= '2024-01-15' AND payment_stamp <= '2024-02-14 23:59:59'
