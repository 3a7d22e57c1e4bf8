-- The labelled returning patients and their total, with each row's place in the report.
WITH bands AS ${returning_by_age_gender}
SELECT row_number() OVER (ORDER BY age_category, gender NULLS FIRST) AS row_no,
       age_category || ' (' || coalesce(gender, 'None') || ')' AS distribution,
       returning_patient_count AS count, NULL::BIGINT AS total_patients
FROM bands
UNION ALL
SELECT count(*) + 1, NULL, NULL, coalesce(sum(returning_patient_count), 0)::BIGINT FROM bands
