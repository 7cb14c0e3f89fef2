WITH silver_attributes AS (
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
SELECT
    a.Customer_ID,
    a.Age,
    f.Monthly_Inhand_Salary,
    f.Num_of_Loan,
    f.Delay_from_due_date,
    f.Outstanding_Debt,
    f.Credit_Utilization_Ratio,
    f.Credit_History_Total_Months AS Credit_History_Age,
    f.Total_EMI_per_month,
    f.Amount_invested_monthly,
    f.Num_Bank_Accounts,
    f.Num_Credit_Card,
    f.Interest_Rate,
    f.Num_of_Delayed_Payment,
    f.Num_Credit_Inquiries,
    CASE WHEN Occupation = 'Accountant' THEN 1 ELSE 0 END AS Occupation_Accountant,
    CASE WHEN Occupation = 'Architect' THEN 1 ELSE 0 END AS Occupation_Architect,
    CASE WHEN Occupation = 'Developer' THEN 1 ELSE 0 END AS Occupation_Developer,
    CASE WHEN Occupation = 'Doctor' THEN 1 ELSE 0 END AS Occupation_Doctor,
    CASE WHEN Occupation = 'Engineer' THEN 1 ELSE 0 END AS Occupation_Engineer,
    CASE WHEN Occupation = 'Entrepreneur' THEN 1 ELSE 0 END AS Occupation_Entrepreneur,
    CASE WHEN Occupation = 'Journalist' THEN 1 ELSE 0 END AS Occupation_Journalist,
    CASE WHEN Occupation = 'Lawyer' THEN 1 ELSE 0 END AS Occupation_Lawyer,
    CASE WHEN Occupation = 'Manager' THEN 1 ELSE 0 END AS Occupation_Manager,
    CASE WHEN Occupation = 'Mechanic' THEN 1 ELSE 0 END AS Occupation_Mechanic,
    CASE WHEN Occupation = 'Media_Manager' THEN 1 ELSE 0 END AS Occupation_Media_Manager,
    CASE WHEN Occupation = 'Musician' THEN 1 ELSE 0 END AS Occupation_Musician,
    CASE WHEN Occupation = 'Scientist' THEN 1 ELSE 0 END AS Occupation_Scientist,
    CASE WHEN Occupation = 'Teacher' THEN 1 ELSE 0 END AS Occupation_Teacher,
    CASE WHEN Occupation = 'Writer' THEN 1 ELSE 0 END AS Occupation_Writer,
    CASE WHEN Credit_Mix = 'Bad' THEN 1 ELSE 0 END AS Credit_Mix_Bad,
    CASE WHEN Credit_Mix = 'Good' THEN 1 ELSE 0 END AS Credit_Mix_Good,
    CASE WHEN Credit_Mix = 'Standard' THEN 1 ELSE 0 END AS Credit_Mix_Standard,
    CASE WHEN Payment_of_Min_Amount = 'No' THEN 1 ELSE 0 END AS Payment_of_Min_Amount_No,
    CASE WHEN Payment_of_Min_Amount = 'Yes' THEN 1 ELSE 0 END AS Payment_of_Min_Amount_Yes,
    CASE WHEN Payment_Behaviour = 'High_spent_Large_value_payments' THEN 1 ELSE 0 END AS Payment_Behaviour_High_spent_Large_value_payments,
    CASE WHEN Payment_Behaviour = 'High_spent_Medium_value_payments' THEN 1 ELSE 0 END AS Payment_Behaviour_High_spent_Medium_value_payments,
    CASE WHEN Payment_Behaviour = 'High_spent_Small_value_payments' THEN 1 ELSE 0 END AS Payment_Behaviour_High_spent_Small_value_payments,
    CASE WHEN Payment_Behaviour = 'Low_spent_Large_value_payments' THEN 1 ELSE 0 END AS Payment_Behaviour_Low_spent_Large_value_payments,
    CASE WHEN Payment_Behaviour = 'Low_spent_Medium_value_payments' THEN 1 ELSE 0 END AS Payment_Behaviour_Low_spent_Medium_value_payments,
    CASE WHEN Payment_Behaviour = 'Low_spent_Small_value_payments' THEN 1 ELSE 0 END AS Payment_Behaviour_Low_spent_Small_value_payments
FROM silver_attributes AS a
JOIN silver_financials AS f ON a.Customer_ID = f.Customer_ID
