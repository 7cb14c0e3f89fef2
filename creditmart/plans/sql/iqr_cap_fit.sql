WITH parsed AS (
    SELECT
        CASE WHEN regexp_full_match(Num_Bank_Accounts, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(Num_Bank_Accounts AS DOUBLE)) AS INTEGER) END AS Num_Bank_Accounts,
        CASE WHEN regexp_full_match(Num_Credit_Card, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(Num_Credit_Card AS DOUBLE)) AS INTEGER) END AS Num_Credit_Card,
        CASE WHEN regexp_full_match(Interest_Rate, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(Interest_Rate AS DOUBLE)) AS INTEGER) END AS Interest_Rate,
        CASE WHEN regexp_full_match(replace(Num_of_Delayed_Payment, '_', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(replace(Num_of_Delayed_Payment, '_', '') AS DOUBLE)) AS INTEGER) END AS Num_of_Delayed_Payment,
        CASE WHEN regexp_full_match(Num_Credit_Inquiries, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(Num_Credit_Inquiries AS DOUBLE)) AS INTEGER) END AS Num_Credit_Inquiries
    FROM features_financials
),
stacked AS (
    UNPIVOT parsed ON Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Num_of_Delayed_Payment, Num_Credit_Inquiries
    INTO NAME "column" VALUE value
),
fences AS (
    SELECT "column",
        quantile_cont(CAST(value AS DOUBLE), 0.25) AS q1,
        quantile_cont(CAST(value AS DOUBLE), 0.75) AS q3
    FROM stacked
    GROUP BY "column"
)
SELECT f."column", f.q1, f.q3, f.q3 + 1.5 * (f.q3 - f.q1) AS fence,
    CASE WHEN f.q3 <> f.q1 THEN
        (SELECT MAX(s.value) FROM stacked AS s WHERE s."column" = f."column" AND s.value < f.q3 + 1.5 * (f.q3 - f.q1))
    END AS cap
FROM fences AS f
