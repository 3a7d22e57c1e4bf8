-- Frequent sets are extended by one greater service at a time, together with the visits that hold them.
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY patient_id, order_date::DATE) AS visit, service_id
    FROM order_entries
    WHERE voided = 0 AND patient_id IS NOT NULL AND service_id IS NOT NULL AND order_date IS NOT NULL
), bar AS (
    SELECT max(visit) AS all_visits, greatest((max(visit) + 199) // 200, 5) AS needed FROM items
), held (visit, bundle) AS (
    SELECT visit, [service_id] FROM items
    QUALIFY count(*) OVER (PARTITION BY service_id) >= (SELECT needed FROM bar)
    UNION ALL
    SELECT visit, list_append(bundle, service_id) FROM held JOIN items USING (visit)
    WHERE service_id > bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle, service_id) >= (SELECT needed FROM bar)
)
SELECT array_to_string(bundle, ',') AS service_ids, len(bundle)::INT AS bundle_size, count(*) AS visits,
       count(*) / (SELECT all_visits FROM bar) AS support
FROM held
WHERE len(bundle) > 1
GROUP BY bundle
