SELECT service_id,
       (row_number() OVER (PARTITION BY service_id ORDER BY sum(owed) DESC, patient_id))::INT AS debtor_rank,
       name AS service_name, patient_id, sum(owed) AS amount_owed,
       sum(owed)::DOUBLE / (sum(sum(owed)) OVER (PARTITION BY service_id))::DOUBLE AS share_of_service
FROM ${unpaid_lines} JOIN services USING (service_id)
GROUP BY service_id, name, patient_id
QUALIFY debtor_rank <= 10
