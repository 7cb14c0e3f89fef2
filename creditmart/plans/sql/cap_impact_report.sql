WITH parsed AS (
    SELECT
        CASE WHEN regexp_full_match(Num_Bank_Accounts, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(Num_Bank_Accounts AS DOUBLE)) AS INTEGER) END AS Num_Bank_Accounts,
        CASE WHEN regexp_full_match(Num_Credit_Card, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(Num_Credit_Card AS DOUBLE)) AS INTEGER) END AS Num_Credit_Card,
        CASE WHEN regexp_full_match(Interest_Rate, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(Interest_Rate AS DOUBLE)) AS INTEGER) END AS Interest_Rate,
        CASE WHEN regexp_full_match(replace(Num_of_Delayed_Payment, '_', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(replace(Num_of_Delayed_Payment, '_', '') AS DOUBLE)) AS INTEGER) END AS Num_of_Delayed_Payment,
        CASE WHEN regexp_full_match(Num_Credit_Inquiries, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(Num_Credit_Inquiries AS DOUBLE)) AS INTEGER) END AS Num_Credit_Inquiries
    FROM features_financials
),
bounds("column", lower, upper) AS (VALUES
    ('Num_Bank_Accounts', 0, 11),
    ('Num_Credit_Card', 0, 11),
    ('Interest_Rate', NULL, 34),
    ('Num_of_Delayed_Payment', NULL, 28),
    ('Num_Credit_Inquiries', NULL, 17)
),
stacked AS (
    SELECT * FROM parsed UNPIVOT INCLUDE NULLS (value FOR "column" IN
        (Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Num_of_Delayed_Payment, Num_Credit_Inquiries))
)
SELECT b."column", CAST(b.lower AS INTEGER) AS lower, CAST(b.upper AS INTEGER) AS upper,
    CAST(COUNT(CASE WHEN s.value < b.lower THEN 1 END) AS BIGINT) AS raised,
    CAST(COUNT(CASE WHEN s.value > b.upper THEN 1 END) AS BIGINT) AS lowered,
    CAST(COUNT(CASE WHEN s.value IS NULL THEN 1 END) AS BIGINT) AS nulls
FROM stacked AS s
JOIN bounds AS b USING ("column")
GROUP BY ALL
