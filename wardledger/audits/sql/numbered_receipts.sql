-- The receipts that have a number, with that number cleaned.
SELECT patient_id, payment_stamp,
       translate(trim(receipt_number, ' '), 'abcdefghijklmnopqrstuvwxyz',
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS number
FROM receipts
WHERE number <> ''
