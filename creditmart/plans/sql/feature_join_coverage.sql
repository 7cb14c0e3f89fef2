WITH a AS (SELECT DISTINCT Customer_ID FROM features_attributes WHERE Customer_ID IS NOT NULL),
f AS (SELECT DISTINCT Customer_ID FROM features_financials WHERE Customer_ID IS NOT NULL)
SELECT 'attributes_only' AS side, CAST(COUNT(*) AS BIGINT) AS customers FROM a ANTI JOIN f USING (Customer_ID)
UNION ALL
SELECT 'financials_only', CAST(COUNT(*) AS BIGINT) FROM f ANTI JOIN a USING (Customer_ID)
UNION ALL
SELECT 'both', CAST(COUNT(*) AS BIGINT) FROM a SEMI JOIN f USING (Customer_ID)
