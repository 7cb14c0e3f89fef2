SELECT 'lms_loan_daily' AS "table", reason, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT CASE
        WHEN snapshot_date IS NULL THEN 'null'
        WHEN CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END IS NULL THEN 'unparseable'
        WHEN day(CAST(snapshot_date AS DATE)) <> 1 THEN 'not_first_of_month'
        WHEN CAST(snapshot_date AS DATE) < DATE '2023-01-01' OR CAST(snapshot_date AS DATE) > DATE '2025-12-01' THEN 'out_of_range'
    END AS reason FROM lms_loan_daily)
WHERE reason IS NOT NULL
GROUP BY reason
UNION ALL
SELECT 'feature_clickstream' AS "table", reason, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT CASE
        WHEN snapshot_date IS NULL THEN 'null'
        WHEN CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END IS NULL THEN 'unparseable'
        WHEN day(CAST(snapshot_date AS DATE)) <> 1 THEN 'not_first_of_month'
        WHEN CAST(snapshot_date AS DATE) < DATE '2023-01-01' OR CAST(snapshot_date AS DATE) > DATE '2025-12-01' THEN 'out_of_range'
    END AS reason FROM feature_clickstream)
WHERE reason IS NOT NULL
GROUP BY reason
