SELECT 'lms_loan_daily' AS "table", 'loan_id' AS "column", 1 AS position, 'string' AS type, CAST(COUNT(loan_id) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'Customer_ID' AS "column", 2 AS position, 'string' AS type, CAST(COUNT(Customer_ID) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_start_date' AS "column", 3 AS position, 'string' AS type, CAST(COUNT(loan_start_date) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'tenure' AS "column", 4 AS position, 'string' AS type, CAST(COUNT(tenure) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'installment_num' AS "column", 5 AS position, 'string' AS type, CAST(COUNT(installment_num) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'loan_amt' AS "column", 6 AS position, 'string' AS type, CAST(COUNT(loan_amt) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'due_amt' AS "column", 7 AS position, 'string' AS type, CAST(COUNT(due_amt) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'paid_amt' AS "column", 8 AS position, 'string' AS type, CAST(COUNT(paid_amt) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'overdue_amt' AS "column", 9 AS position, 'string' AS type, CAST(COUNT(overdue_amt) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'balance' AS "column", 10 AS position, 'string' AS type, CAST(COUNT(balance) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM lms_loan_daily
UNION ALL
SELECT 'lms_loan_daily' AS "table", 'snapshot_date' AS "column", 11 AS position, 'string' AS type, CAST(COUNT(snapshot_date) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM lms_loan_daily
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_1' AS "column", 1 AS position, 'string' AS type, CAST(COUNT(fe_1) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_2' AS "column", 2 AS position, 'string' AS type, CAST(COUNT(fe_2) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_3' AS "column", 3 AS position, 'string' AS type, CAST(COUNT(fe_3) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_4' AS "column", 4 AS position, 'string' AS type, CAST(COUNT(fe_4) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_5' AS "column", 5 AS position, 'string' AS type, CAST(COUNT(fe_5) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_6' AS "column", 6 AS position, 'string' AS type, CAST(COUNT(fe_6) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_7' AS "column", 7 AS position, 'string' AS type, CAST(COUNT(fe_7) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_8' AS "column", 8 AS position, 'string' AS type, CAST(COUNT(fe_8) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_9' AS "column", 9 AS position, 'string' AS type, CAST(COUNT(fe_9) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_10' AS "column", 10 AS position, 'string' AS type, CAST(COUNT(fe_10) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_11' AS "column", 11 AS position, 'string' AS type, CAST(COUNT(fe_11) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_12' AS "column", 12 AS position, 'string' AS type, CAST(COUNT(fe_12) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_13' AS "column", 13 AS position, 'string' AS type, CAST(COUNT(fe_13) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_14' AS "column", 14 AS position, 'string' AS type, CAST(COUNT(fe_14) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_15' AS "column", 15 AS position, 'string' AS type, CAST(COUNT(fe_15) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_16' AS "column", 16 AS position, 'string' AS type, CAST(COUNT(fe_16) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_17' AS "column", 17 AS position, 'string' AS type, CAST(COUNT(fe_17) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_18' AS "column", 18 AS position, 'string' AS type, CAST(COUNT(fe_18) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_19' AS "column", 19 AS position, 'string' AS type, CAST(COUNT(fe_19) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'fe_20' AS "column", 20 AS position, 'string' AS type, CAST(COUNT(fe_20) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'Customer_ID' AS "column", 21 AS position, 'string' AS type, CAST(COUNT(Customer_ID) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS "table", 'snapshot_date' AS "column", 22 AS position, 'string' AS type, CAST(COUNT(snapshot_date) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'features_attributes' AS "table", 'Customer_ID' AS "column", 1 AS position, 'string' AS type, CAST(COUNT(Customer_ID) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Name' AS "column", 2 AS position, 'string' AS type, CAST(COUNT(Name) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Age' AS "column", 3 AS position, 'string' AS type, CAST(COUNT(Age) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'SSN' AS "column", 4 AS position, 'string' AS type, CAST(COUNT(SSN) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'Occupation' AS "column", 5 AS position, 'string' AS type, CAST(COUNT(Occupation) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_attributes
UNION ALL
SELECT 'features_attributes' AS "table", 'snapshot_date' AS "column", 6 AS position, 'string' AS type, CAST(COUNT(snapshot_date) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_attributes
UNION ALL
SELECT 'features_financials' AS "table", 'Customer_ID' AS "column", 1 AS position, 'string' AS type, CAST(COUNT(Customer_ID) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Annual_Income' AS "column", 2 AS position, 'string' AS type, CAST(COUNT(Annual_Income) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Monthly_Inhand_Salary' AS "column", 3 AS position, 'string' AS type, CAST(COUNT(Monthly_Inhand_Salary) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Bank_Accounts' AS "column", 4 AS position, 'string' AS type, CAST(COUNT(Num_Bank_Accounts) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Credit_Card' AS "column", 5 AS position, 'string' AS type, CAST(COUNT(Num_Credit_Card) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Interest_Rate' AS "column", 6 AS position, 'string' AS type, CAST(COUNT(Interest_Rate) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Delay_from_due_date' AS "column", 7 AS position, 'string' AS type, CAST(COUNT(Delay_from_due_date) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Type_of_Loan' AS "column", 8 AS position, 'string' AS type, CAST(COUNT(Type_of_Loan) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_of_Loan' AS "column", 9 AS position, 'string' AS type, CAST(COUNT(Num_of_Loan) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_of_Delayed_Payment' AS "column", 10 AS position, 'string' AS type, CAST(COUNT(Num_of_Delayed_Payment) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Changed_Credit_Limit' AS "column", 11 AS position, 'string' AS type, CAST(COUNT(Changed_Credit_Limit) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Num_Credit_Inquiries' AS "column", 12 AS position, 'string' AS type, CAST(COUNT(Num_Credit_Inquiries) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_Mix' AS "column", 13 AS position, 'string' AS type, CAST(COUNT(Credit_Mix) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Outstanding_Debt' AS "column", 14 AS position, 'string' AS type, CAST(COUNT(Outstanding_Debt) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_Utilization_Ratio' AS "column", 15 AS position, 'string' AS type, CAST(COUNT(Credit_Utilization_Ratio) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Credit_History_Age' AS "column", 16 AS position, 'string' AS type, CAST(COUNT(Credit_History_Age) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Payment_of_Min_Amount' AS "column", 17 AS position, 'string' AS type, CAST(COUNT(Payment_of_Min_Amount) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Total_EMI_per_month' AS "column", 18 AS position, 'string' AS type, CAST(COUNT(Total_EMI_per_month) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Amount_invested_monthly' AS "column", 19 AS position, 'string' AS type, CAST(COUNT(Amount_invested_monthly) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Payment_Behaviour' AS "column", 20 AS position, 'string' AS type, CAST(COUNT(Payment_Behaviour) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'Monthly_Balance' AS "column", 21 AS position, 'string' AS type, CAST(COUNT(Monthly_Balance) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
UNION ALL
SELECT 'features_financials' AS "table", 'snapshot_date' AS "column", 22 AS position, 'string' AS type, CAST(COUNT(snapshot_date) AS BIGINT) AS non_null, CAST(COUNT(*) AS BIGINT) AS rows FROM features_financials
