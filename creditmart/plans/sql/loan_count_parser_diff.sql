WITH compared AS (
    SELECT
        Type_of_Loan,
        Num_of_Loan,
        CASE WHEN Type_of_Loan IS NULL OR Type_of_Loan = '' THEN 0
            ELSE CAST(len(string_split(Type_of_Loan, ',')) AS INTEGER) END AS layer_count,
        CASE WHEN regexp_matches(Type_of_Loan, '\S') THEN CAST(len(string_split(Type_of_Loan, ',')) AS INTEGER) ELSE 0 END AS trimmed_count,
        CASE WHEN regexp_full_match(Num_of_Loan, '[+-]?\d+') THEN TRY_CAST(Num_of_Loan AS INTEGER) END AS claimed
    FROM features_financials
)
SELECT Type_of_Loan, Num_of_Loan, layer_count, trimmed_count, claimed, CAST(COUNT(*) AS BIGINT) AS rows
FROM compared
WHERE layer_count IS DISTINCT FROM trimmed_count OR layer_count IS DISTINCT FROM claimed
GROUP BY ALL
