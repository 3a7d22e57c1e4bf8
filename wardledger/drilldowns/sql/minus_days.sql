SELECT count(*) FILTER (payment_stamp >= '2024-02-13 12:00:00') AS last_1_days,
       count(*) FILTER (payment_stamp >= '2024-02-07 12:00:00') AS last_7_days,
       count(*) FILTER (payment_stamp >= '2024-01-15 12:00:00') AS last_30_days,
       count(*) FILTER (payment_stamp >= '2023-11-16 12:00:00') AS last_90_days
FROM receipts
WHERE payment_stamp <= '2024-02-14 12:00:00'
