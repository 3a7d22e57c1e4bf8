SELECT patient_id, gender, age AS age_years, coalesce(five_year_band, 'Other') AS five_year_band,
       coalesce(life_stage, 'Unknown') AS life_stage, coalesce(age_category, 'adult') AS age_category,
       billing.*, payments.*
FROM patient LEFT JOIN ${banded_people} USING (patient_id),
LATERAL (
    SELECT count(*) AS order_lines, count(DISTINCT service_id) AS services_used,
           coalesce(sum(full_price), 0) AS total_billed, coalesce(sum(amount_paid), 0) AS total_paid
    FROM order_entries line WHERE line.voided = 0 AND line.patient_id = patient.patient_id
) billing,
LATERAL (
    SELECT count(*) AS receipt_rows, max(payment_stamp) AS last_payment
    FROM receipts WHERE receipts.patient_id = patient.patient_id
) payments
