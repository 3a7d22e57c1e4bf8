-- Every account takes over the smallest label among its neighbours until nothing changes.
WITH RECURSIVE holders AS (SELECT DISTINCT number, patient_id FROM ${numbered_receipts}),
links AS (
    SELECT DISTINCT one.patient_id AS here, other.patient_id AS there
    FROM holders one JOIN holders other USING (number) WHERE here <> there
), labels (patient_id, group_id) USING KEY (patient_id) AS (
    SELECT DISTINCT patient_id, patient_id FROM receipts WHERE patient_id IS NOT NULL
    UNION ALL
    SELECT there, min(changed.group_id)
    FROM labels changed JOIN links ON here = changed.patient_id
    JOIN recurring.labels held ON there = held.patient_id
    WHERE changed.group_id < held.group_id
    GROUP BY there
)
SELECT patient_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
