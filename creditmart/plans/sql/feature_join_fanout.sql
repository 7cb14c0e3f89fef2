WITH a AS (SELECT Customer_ID, CAST(COUNT(*) AS BIGINT) AS attribute_rows FROM features_attributes GROUP BY Customer_ID),
f AS (SELECT Customer_ID, CAST(COUNT(*) AS BIGINT) AS financial_rows FROM features_financials GROUP BY Customer_ID)
SELECT a.Customer_ID, a.attribute_rows, f.financial_rows, a.attribute_rows * f.financial_rows AS joined_rows
FROM a JOIN f ON a.Customer_ID = f.Customer_ID
WHERE a.attribute_rows * f.financial_rows > 1
