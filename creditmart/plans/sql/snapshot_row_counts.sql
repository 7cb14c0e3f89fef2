SELECT 'lms_loan_daily' AS "table", CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snapshot_date, CAST(COUNT(*) AS BIGINT) AS rows
FROM lms_loan_daily
GROUP BY 2
UNION ALL
SELECT 'feature_clickstream' AS "table", CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snapshot_date, CAST(COUNT(*) AS BIGINT) AS rows
FROM feature_clickstream
GROUP BY 2
UNION ALL
SELECT 'features_attributes' AS "table", CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snapshot_date, CAST(COUNT(*) AS BIGINT) AS rows
FROM features_attributes
GROUP BY 2
UNION ALL
SELECT 'features_financials' AS "table", CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snapshot_date, CAST(COUNT(*) AS BIGINT) AS rows
FROM features_financials
GROUP BY 2
