WITH months AS (
    SELECT strftime(m, '%Y-%m-%d') AS month
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS t(m)
),
typed AS (
    SELECT
        CASE WHEN regexp_full_match(fe_1, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_1 AS DOUBLE)) AS INTEGER) END AS fe_1,
        CASE WHEN regexp_full_match(fe_2, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_2 AS DOUBLE)) AS INTEGER) END AS fe_2,
        CASE WHEN regexp_full_match(fe_3, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_3 AS DOUBLE)) AS INTEGER) END AS fe_3,
        CASE WHEN regexp_full_match(fe_4, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_4 AS DOUBLE)) AS INTEGER) END AS fe_4,
        CASE WHEN regexp_full_match(fe_5, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_5 AS DOUBLE)) AS INTEGER) END AS fe_5,
        CASE WHEN regexp_full_match(fe_6, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_6 AS DOUBLE)) AS INTEGER) END AS fe_6,
        CASE WHEN regexp_full_match(fe_7, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_7 AS DOUBLE)) AS INTEGER) END AS fe_7,
        CASE WHEN regexp_full_match(fe_8, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_8 AS DOUBLE)) AS INTEGER) END AS fe_8,
        CASE WHEN regexp_full_match(fe_9, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_9 AS DOUBLE)) AS INTEGER) END AS fe_9,
        CASE WHEN regexp_full_match(fe_10, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_10 AS DOUBLE)) AS INTEGER) END AS fe_10,
        CASE WHEN regexp_full_match(fe_11, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_11 AS DOUBLE)) AS INTEGER) END AS fe_11,
        CASE WHEN regexp_full_match(fe_12, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_12 AS DOUBLE)) AS INTEGER) END AS fe_12,
        CASE WHEN regexp_full_match(fe_13, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_13 AS DOUBLE)) AS INTEGER) END AS fe_13,
        CASE WHEN regexp_full_match(fe_14, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_14 AS DOUBLE)) AS INTEGER) END AS fe_14,
        CASE WHEN regexp_full_match(fe_15, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_15 AS DOUBLE)) AS INTEGER) END AS fe_15,
        CASE WHEN regexp_full_match(fe_16, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_16 AS DOUBLE)) AS INTEGER) END AS fe_16,
        CASE WHEN regexp_full_match(fe_17, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_17 AS DOUBLE)) AS INTEGER) END AS fe_17,
        CASE WHEN regexp_full_match(fe_18, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_18 AS DOUBLE)) AS INTEGER) END AS fe_18,
        CASE WHEN regexp_full_match(fe_19, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_19 AS DOUBLE)) AS INTEGER) END AS fe_19,
        CASE WHEN regexp_full_match(fe_20, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(fe_20 AS DOUBLE)) AS INTEGER) END AS fe_20,
        Customer_ID,
        CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snapshot_date
    FROM feature_clickstream
    WHERE snapshot_date IN (SELECT month FROM months)
),
stacked AS (
    SELECT snapshot_date, feature, value
    FROM typed UNPIVOT INCLUDE NULLS (value FOR feature IN (fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10, fe_11, fe_12, fe_13, fe_14, fe_15, fe_16, fe_17, fe_18, fe_19, fe_20))
)
SELECT snapshot_date, feature,
    COUNT(*) AS "rows",
    COUNT(value) AS non_null,
    AVG(CAST(value AS DOUBLE)) AS mean,
    MIN(value) AS "min",
    MAX(value) AS "max",
    quantile_cont(CAST(value AS DOUBLE), 0.25) AS p25,
    quantile_cont(CAST(value AS DOUBLE), 0.5) AS median,
    quantile_cont(CAST(value AS DOUBLE), 0.75) AS p75
FROM stacked
GROUP BY snapshot_date, feature
