WITH silver_attributes AS (
    SELECT
        Customer_ID,
        Name,
        Age,
        CASE WHEN regexp_full_match(SSN, '\d{3}-\d{2}-\d{4}') THEN SSN END AS SSN,
        CASE WHEN Occupation = '_______' THEN 'Unemployed' ELSE Occupation END AS Occupation,
        CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snapshot_date,
        CASE WHEN Age < 0 OR Age > 100 THEN 1 ELSE 0 END AS Age_Anomaly_Flag,
        CASE WHEN regexp_full_match(SSN, '\d{3}-\d{2}-\d{4}') THEN 0 ELSE 1 END AS SSN_Flag
    FROM (SELECT * EXCLUDE (Age), CASE WHEN regexp_full_match(replace(Age, '_', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(replace(Age, '_', '') AS DOUBLE)) AS INTEGER) END AS Age FROM features_attributes)
)
SELECT
    CAST(COUNT(*) AS BIGINT) AS rows,
    CAST(COUNT(CASE WHEN Age_Anomaly_Flag = 1 THEN 1 END) AS BIGINT) AS age_anomaly_rows,
    CAST(COUNT(CASE WHEN Age IS NULL THEN 1 END) AS BIGINT) AS age_null_rows,
    CAST(COUNT(CASE WHEN SSN_Flag = 1 THEN 1 END) AS BIGINT) AS ssn_flag_rows,
    CAST(COUNT(CASE WHEN Occupation = 'Unemployed' THEN 1 END) AS BIGINT) AS unemployed_rows
FROM silver_attributes
