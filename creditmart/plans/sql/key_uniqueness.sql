SELECT 'lms_loan_daily' AS "table", 'Customer_ID' AS "column", rows, distinct_values, rows = distinct_values AS is_unique
FROM (
    SELECT CAST(COUNT(*) AS BIGINT) AS rows,
        CAST(COUNT(DISTINCT Customer_ID) + MAX(CASE WHEN Customer_ID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values
    FROM lms_loan_daily
)
UNION ALL
SELECT 'feature_clickstream' AS "table", 'Customer_ID' AS "column", rows, distinct_values, rows = distinct_values AS is_unique
FROM (
    SELECT CAST(COUNT(*) AS BIGINT) AS rows,
        CAST(COUNT(DISTINCT Customer_ID) + MAX(CASE WHEN Customer_ID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values
    FROM feature_clickstream
)
UNION ALL
SELECT 'features_attributes' AS "table", 'Customer_ID' AS "column", rows, distinct_values, rows = distinct_values AS is_unique
FROM (
    SELECT CAST(COUNT(*) AS BIGINT) AS rows,
        CAST(COUNT(DISTINCT Customer_ID) + MAX(CASE WHEN Customer_ID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values
    FROM features_attributes
)
UNION ALL
SELECT 'features_financials' AS "table", 'Customer_ID' AS "column", rows, distinct_values, rows = distinct_values AS is_unique
FROM (
    SELECT CAST(COUNT(*) AS BIGINT) AS rows,
        CAST(COUNT(DISTINCT Customer_ID) + MAX(CASE WHEN Customer_ID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values
    FROM features_financials
)
