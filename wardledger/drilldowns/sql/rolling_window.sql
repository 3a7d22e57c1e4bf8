SELECT * FROM patient WHERE date_created >= '2024-01-15 12:00:00' AND date_created <= '2024-02-14 12:00:00'
