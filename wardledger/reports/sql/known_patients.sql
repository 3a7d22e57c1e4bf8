-- The patients that have a person.
SELECT * FROM patient JOIN ${banded_people} USING (patient_id)
