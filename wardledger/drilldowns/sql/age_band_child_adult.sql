SELECT age_category AS band, gender, count(*) AS patients FROM ${known_patients} GROUP BY ALL
