SELECT person.*, age FROM person JOIN ${banded_people} ON patient_id = person_id
