-- The common slope is that of a plain regression once each weekday's means are taken out.
WITH daily AS (
    SELECT service_id, order_date::DATE - DATE '2023-02-15' AS day, count(*) AS lines,
           sum(full_price) AS billed
    FROM ${named_lines} WHERE day BETWEEN 0 AND 363 GROUP BY ALL
), series AS (
    SELECT service_id, day, day % 7 AS weekday, coalesce(lines, 0) AS lines, coalesce(billed, 0) AS billed
    FROM (SELECT service_id, unnest(range(364)) AS day FROM (SELECT DISTINCT service_id FROM daily))
    LEFT JOIN daily USING (service_id, day)
), levels AS (
    SELECT service_id, weekday, avg(day) AS mean_day, avg(lines) AS mean_lines, avg(billed) AS mean_billed
    FROM series GROUP BY ALL
), slopes AS (
    SELECT service_id, regr_slope(lines - mean_lines, day - mean_day) AS lines_slope,
           regr_slope(billed - mean_billed, day - mean_day) AS billed_slope, unnest(range(364, 394)) AS ahead
    FROM series JOIN levels USING (service_id, weekday) GROUP BY service_id
)
SELECT service_id, DATE '2023-02-15' + ahead::INT AS forecast_date,
       mean_lines + lines_slope * (ahead - mean_day) AS forecast_lines,
       mean_billed + billed_slope * (ahead - mean_day) AS forecast_billed
FROM slopes JOIN levels USING (service_id)
WHERE ahead % 7 = weekday
