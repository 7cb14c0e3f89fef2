WITH lenient AS (
    SELECT *,
        string_split(replace(replace(Credit_History_Age, ' Years', ''), ' Months', ''), ' and ') AS parts
    FROM features_financials
),
lenient_parts AS (
    SELECT *,
        TRY_CAST(regexp_extract(parts[1], '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS part_years,
        CASE WHEN len(parts) = 1 THEN 0
            ELSE TRY_CAST(regexp_extract(parts[2], '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) END AS part_months
    FROM lenient
),
compared AS (
    SELECT
        Credit_History_Age,
        TRY_CAST(CAST(CASE WHEN regexp_full_match(string_split(Credit_History_Age, ' Years')[1], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(string_split(Credit_History_Age, ' Years')[1] AS DOUBLE)) AS INTEGER) END AS BIGINT) * 12
            + CASE WHEN regexp_full_match(replace(string_split(Credit_History_Age, 'and ')[-1], ' Months', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(replace(string_split(Credit_History_Age, 'and ')[-1], ' Months', '') AS DOUBLE)) AS INTEGER) END AS INTEGER) AS layer_months,
        TRY_CAST(CAST(part_years AS BIGINT) * 12 + part_months AS INTEGER) AS lenient_months
    FROM lenient_parts
)
SELECT Credit_History_Age, layer_months, lenient_months, CAST(COUNT(*) AS BIGINT) AS rows
FROM compared
WHERE layer_months IS DISTINCT FROM lenient_months
GROUP BY ALL
