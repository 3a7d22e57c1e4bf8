WITH serials AS (
    SELECT DISTINCT split_part(number, '-', 1) AS book,
           try_cast(split_part(number, '-', 2) AS BIGINT) AS serial
    FROM ${numbered_receipts} WHERE regexp_full_match(number, '[A-Z]+-[0-9]{1,18}')
), neighbours AS (
    SELECT *, lead(serial) OVER (PARTITION BY book ORDER BY serial) AS next_serial FROM serials
)
SELECT book, serial + 1 AS gap_start, next_serial - 1 AS gap_end, next_serial - serial - 1 AS missing_count
FROM neighbours
WHERE missing_count > 0
