SELECT day, count(patient_id) AS total_returning_patients FROM ${repeat_keys} GROUP BY ALL
