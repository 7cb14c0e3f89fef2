SELECT 'features_attributes' AS "table", Customer_ID, CAST(SUM(n) AS BIGINT) AS rows,
    CAST(COUNT(*) AS BIGINT) AS distinct_rows, CAST(COUNT(DISTINCT snapshot_date) AS BIGINT) AS snapshots
FROM (SELECT Customer_ID, Name, Age, SSN, Occupation, snapshot_date, COUNT(*) AS n FROM features_attributes GROUP BY ALL)
GROUP BY Customer_ID
HAVING SUM(n) > 1
UNION ALL
SELECT 'features_financials' AS "table", Customer_ID, CAST(SUM(n) AS BIGINT) AS rows,
    CAST(COUNT(*) AS BIGINT) AS distinct_rows, CAST(COUNT(DISTINCT snapshot_date) AS BIGINT) AS snapshots
FROM (SELECT Customer_ID, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Delay_from_due_date, Type_of_Loan, Num_of_Loan, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Credit_Mix, Outstanding_Debt, Credit_Utilization_Ratio, Credit_History_Age, Payment_of_Min_Amount, Total_EMI_per_month, Amount_invested_monthly, Payment_Behaviour, Monthly_Balance, snapshot_date, COUNT(*) AS n FROM features_financials GROUP BY ALL)
GROUP BY Customer_ID
HAVING SUM(n) > 1
