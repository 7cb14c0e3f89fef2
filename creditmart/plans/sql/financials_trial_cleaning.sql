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
)
SELECT
    Customer_ID,
    CASE WHEN regexp_matches(Type_of_Loan, '\S') THEN CAST(len(string_split(Type_of_Loan, ',')) AS INTEGER) ELSE 0 END AS Num_of_Loan,
    TRY_CAST(CAST(part_years AS BIGINT) * 12 + part_months AS INTEGER) AS Credit_History_Total_Months
FROM lenient_parts
