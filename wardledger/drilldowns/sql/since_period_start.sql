SELECT * FROM patient WHERE voided = 0 AND date_created >= '2024-02-01'
