SELECT patient_id, date_created, gender, age FROM ${known_patients}
