SELECT * FROM patient WHERE voided = 0 AND date_created::DATE = '2024-02-14'
