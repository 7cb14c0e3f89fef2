WITH months AS (
    SELECT strftime(m, '%Y-%m-%d') AS month
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS t(m)
),
landed AS (
    SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date
    FROM lms_loan_daily
    WHERE snapshot_date IN (SELECT month FROM months)
),
typed AS (
    SELECT
        loan_id,
        Customer_ID,
        CASE WHEN regexp_full_match(loan_start_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(loan_start_date AS DATE) END AS loan_start_date,
        CASE WHEN regexp_full_match(tenure, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(tenure AS DOUBLE)) AS INTEGER) END AS tenure,
        CASE WHEN regexp_full_match(installment_num, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(installment_num AS DOUBLE)) AS INTEGER) END AS installment_num,
        CASE WHEN regexp_full_match(loan_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(loan_amt AS FLOAT) END AS loan_amt,
        CASE WHEN regexp_full_match(due_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(due_amt AS FLOAT) END AS due_amt,
        CASE WHEN regexp_full_match(paid_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(paid_amt AS FLOAT) END AS paid_amt,
        CASE WHEN regexp_full_match(overdue_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(overdue_amt AS FLOAT) END AS overdue_amt,
        CASE WHEN regexp_full_match(balance, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(balance AS FLOAT) END AS balance,
        CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snapshot_date
    FROM landed
),
counted AS (
    -- missed instalments: ceiling of overdue over due, the 32-bit amounts divided as doubles
    SELECT *,
        installment_num AS mob,
        TRY_CAST(CEIL(CAST(overdue_amt AS DOUBLE) / NULLIF(CAST(due_amt AS DOUBLE), 0)) AS INTEGER)
            AS installments_missed
    FROM typed
),
filled AS (
    -- every numeric NULL becomes 0 after the division and before the dates
    SELECT
        loan_id,
        Customer_ID,
        loan_start_date,
        COALESCE(tenure, 0) AS tenure,
        COALESCE(installment_num, 0) AS installment_num,
        COALESCE(loan_amt, CAST(0 AS FLOAT)) AS loan_amt,
        COALESCE(due_amt, CAST(0 AS FLOAT)) AS due_amt,
        COALESCE(paid_amt, CAST(0 AS FLOAT)) AS paid_amt,
        COALESCE(overdue_amt, CAST(0 AS FLOAT)) AS overdue_amt,
        COALESCE(balance, CAST(0 AS FLOAT)) AS balance,
        snapshot_date,
        COALESCE(mob, 0) AS mob,
        COALESCE(installments_missed, 0) AS installments_missed
    FROM counted
),
dated AS (
    SELECT *,
        CASE WHEN installments_missed > 0
            THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
    FROM filled
),
silver_loans AS (
    SELECT
        loan_id,
        Customer_ID,
        loan_start_date,
        tenure,
        installment_num,
        loan_amt,
        due_amt,
        paid_amt,
        overdue_amt,
        balance,
        snapshot_date,
        mob,
        installments_missed,
        first_missed_date,
        CASE WHEN overdue_amt > 0
            THEN CAST(date_diff('day', first_missed_date, snapshot_date) AS INTEGER) ELSE 0 END AS dpd
    FROM dated
),
silver_attributes AS (
    SELECT
        Customer_ID,
        Name,
        Age,
        CASE WHEN regexp_full_match(SSN, '\d{3}-\d{2}-\d{4}') THEN SSN END AS SSN,
        CASE WHEN Occupation = '_______' THEN 'Unemployed' ELSE Occupation END AS Occupation,
        CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snapshot_date,
        CASE WHEN Age < 0 OR Age > 100 THEN 1 ELSE 0 END AS Age_Anomaly_Flag,
        CASE WHEN regexp_full_match(SSN, '\d{3}-\d{2}-\d{4}') THEN 0 ELSE 1 END AS SSN_Flag
    FROM (SELECT * EXCLUDE (Age), CASE WHEN regexp_full_match(replace(Age, '_', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(replace(Age, '_', '') AS DOUBLE)) AS INTEGER) END AS Age FROM features_attributes)
),
parsed_financials AS (
    SELECT *,
        CASE WHEN regexp_full_match(Num_Bank_Accounts, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(Num_Bank_Accounts AS DOUBLE)) AS INTEGER) END AS parsed_bank_accounts,
        CASE WHEN regexp_full_match(Num_Credit_Card, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(Num_Credit_Card AS DOUBLE)) AS INTEGER) END AS parsed_credit_cards,
        CASE WHEN regexp_full_match(Interest_Rate, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(Interest_Rate AS DOUBLE)) AS INTEGER) END AS parsed_interest_rate,
        CASE WHEN regexp_full_match(replace(Num_of_Delayed_Payment, '_', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(replace(Num_of_Delayed_Payment, '_', '') AS DOUBLE)) AS INTEGER) END AS parsed_delayed_payments,
        CASE WHEN regexp_full_match(Num_Credit_Inquiries, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(Num_Credit_Inquiries AS DOUBLE)) AS INTEGER) END AS parsed_credit_inquiries,
        CASE WHEN regexp_full_match(string_split(Credit_History_Age, ' Years')[1], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(string_split(Credit_History_Age, ' Years')[1] AS DOUBLE)) AS INTEGER) END AS parsed_history_years,
        CASE WHEN regexp_full_match(replace(string_split(Credit_History_Age, 'and ')[-1], ' Months', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(replace(string_split(Credit_History_Age, 'and ')[-1], ' Months', '') AS DOUBLE)) AS INTEGER) END AS parsed_history_months
    FROM features_financials
),
silver_financials AS (
    SELECT
        Customer_ID,
        CASE WHEN regexp_full_match(replace(Annual_Income, '_', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(replace(Annual_Income, '_', '') AS FLOAT) END AS Annual_Income,
        CASE WHEN regexp_full_match(Monthly_Inhand_Salary, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(Monthly_Inhand_Salary AS FLOAT) END AS Monthly_Inhand_Salary,
        CASE WHEN parsed_bank_accounts < 0 THEN 0 WHEN parsed_bank_accounts > 11 THEN 11 ELSE parsed_bank_accounts END AS Num_Bank_Accounts,
        CASE WHEN parsed_credit_cards < 0 THEN 0 WHEN parsed_credit_cards > 11 THEN 11 ELSE parsed_credit_cards END AS Num_Credit_Card,
        CASE WHEN parsed_interest_rate > 34 THEN 34 ELSE parsed_interest_rate END AS Interest_Rate,
        CASE WHEN regexp_full_match(Delay_from_due_date, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(Delay_from_due_date AS DOUBLE)) AS INTEGER) END AS Delay_from_due_date,
        Type_of_Loan,
        CASE WHEN Type_of_Loan IS NULL OR Type_of_Loan = '' THEN 0
            ELSE CAST(len(string_split(Type_of_Loan, ',')) AS INTEGER) END AS Num_of_Loan,
        CASE WHEN parsed_delayed_payments > 28 THEN 28 ELSE parsed_delayed_payments END AS Num_of_Delayed_Payment,
        CASE WHEN regexp_full_match(CASE WHEN Changed_Credit_Limit = '_' THEN '0' ELSE Changed_Credit_Limit END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN Changed_Credit_Limit = '_' THEN '0' ELSE Changed_Credit_Limit END AS FLOAT) END AS Changed_Credit_Limit,
        CASE WHEN parsed_credit_inquiries > 17 THEN 17 ELSE parsed_credit_inquiries END AS Num_Credit_Inquiries,
        CASE WHEN Credit_Mix = '_' THEN 'Unknown' ELSE Credit_Mix END AS Credit_Mix,
        CASE WHEN regexp_full_match(replace(Outstanding_Debt, '_', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(replace(Outstanding_Debt, '_', '') AS FLOAT) END AS Outstanding_Debt,
        CASE WHEN regexp_full_match(Credit_Utilization_Ratio, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(Credit_Utilization_Ratio AS FLOAT) END AS Credit_Utilization_Ratio,
        Credit_History_Age,
        parsed_history_years AS Years,
        parsed_history_months AS Months,
        TRY_CAST(CAST(parsed_history_years AS BIGINT) * 12 + parsed_history_months AS INTEGER) AS Credit_History_Total_Months,
        CASE WHEN Payment_of_Min_Amount = 'NM' THEN 'Unknown' ELSE Payment_of_Min_Amount END AS Payment_of_Min_Amount,
        CASE WHEN regexp_full_match(Total_EMI_per_month, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(Total_EMI_per_month AS FLOAT) END AS Total_EMI_per_month,
        CASE WHEN regexp_full_match(replace(Amount_invested_monthly, '_', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(replace(Amount_invested_monthly, '_', '') AS FLOAT) END AS Amount_invested_monthly,
        CASE WHEN Payment_Behaviour = '!@9#%8' THEN 'Unknown' ELSE Payment_Behaviour END AS Payment_Behaviour,
        CASE WHEN regexp_full_match(replace(Monthly_Balance, '_', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(replace(Monthly_Balance, '_', '') AS FLOAT) END AS Monthly_Balance,
        CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snapshot_date
    FROM parsed_financials
)
SELECT 'bronze_lms_loan_daily' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM landed
UNION ALL SELECT 'bronze_feature_clickstream', CAST(COUNT(*) AS BIGINT) FROM feature_clickstream WHERE snapshot_date IN (SELECT month FROM months)
UNION ALL SELECT 'bronze_features_attributes', CAST(COUNT(*) AS BIGINT) FROM features_attributes
UNION ALL SELECT 'bronze_features_financials', CAST(COUNT(*) AS BIGINT) FROM features_financials
UNION ALL SELECT 'silver_lms_loan_daily', CAST(COUNT(*) AS BIGINT) FROM silver_loans
UNION ALL SELECT 'silver_feature_clickstream', CAST(COUNT(*) AS BIGINT) FROM feature_clickstream WHERE snapshot_date IN (SELECT month FROM months)
UNION ALL SELECT 'silver_features_attributes', CAST(COUNT(*) AS BIGINT) FROM silver_attributes
UNION ALL SELECT 'silver_features_financials', CAST(COUNT(*) AS BIGINT) FROM silver_financials
UNION ALL SELECT 'gold_label_store', CAST(COUNT(*) AS BIGINT) FROM silver_loans WHERE mob = 6
UNION ALL SELECT 'gold_feature_store', CAST(COUNT(*) AS BIGINT)
    FROM silver_attributes AS a JOIN silver_financials AS f ON a.Customer_ID = f.Customer_ID
