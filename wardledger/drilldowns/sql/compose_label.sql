SELECT band || ' (' || coalesce(gender, 'None') || ')' AS distribution, patients
FROM ${age_band_child_adult}
