-- The 365 dates up to the report date.
SELECT DATE '2023-02-15' + days::INT AS report_date FROM range(365) offsets (days)
