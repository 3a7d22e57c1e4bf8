WITH newest AS MATERIALIZED (
    SELECT * FROM ${identified_rows} JOIN ${usable_dumps} USING (file_id) WHERE next_modified_at IS NULL
), offers AS (
    SELECT site_id, service.name AS service_name, tariff.price_type, min(tariff.price) AS price
    FROM newest tariff JOIN newest service USING (site_id, service_id)
    WHERE tariff.table_name = 'service_prices' AND tariff.voided = 0 AND tariff.price IS NOT NULL
      AND service.table_name = 'services' AND service.name IS NOT NULL
    GROUP BY ALL
)
SELECT service_name, price_type, count(*) AS sites, min(price) AS lowest_price,
       list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price, max(price) AS highest_price,
       first(site_id ORDER BY price, site_id) AS cheapest_site_id,
       first(site_id ORDER BY price DESC, site_id) AS dearest_site_id
FROM offers
GROUP BY service_name, price_type
