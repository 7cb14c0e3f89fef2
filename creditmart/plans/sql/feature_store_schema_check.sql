SELECT * FROM (VALUES
    (1, 'Customer_ID', 'string'),
    (2, 'Age', 'int'),
    (3, 'Monthly_Inhand_Salary', 'float'),
    (4, 'Num_of_Loan', 'int'),
    (5, 'Delay_from_due_date', 'int'),
    (6, 'Outstanding_Debt', 'float'),
    (7, 'Credit_Utilization_Ratio', 'float'),
    (8, 'Credit_History_Age', 'int'),
    (9, 'Total_EMI_per_month', 'float'),
    (10, 'Amount_invested_monthly', 'float'),
    (11, 'Num_Bank_Accounts', 'int'),
    (12, 'Num_Credit_Card', 'int'),
    (13, 'Interest_Rate', 'int'),
    (14, 'Num_of_Delayed_Payment', 'int'),
    (15, 'Num_Credit_Inquiries', 'int'),
    (16, 'Occupation_Accountant', 'int'),
    (17, 'Occupation_Architect', 'int'),
    (18, 'Occupation_Developer', 'int'),
    (19, 'Occupation_Doctor', 'int'),
    (20, 'Occupation_Engineer', 'int'),
    (21, 'Occupation_Entrepreneur', 'int'),
    (22, 'Occupation_Journalist', 'int'),
    (23, 'Occupation_Lawyer', 'int'),
    (24, 'Occupation_Manager', 'int'),
    (25, 'Occupation_Mechanic', 'int'),
    (26, 'Occupation_Media_Manager', 'int'),
    (27, 'Occupation_Musician', 'int'),
    (28, 'Occupation_Scientist', 'int'),
    (29, 'Occupation_Teacher', 'int'),
    (30, 'Occupation_Writer', 'int'),
    (31, 'Credit_Mix_Bad', 'int'),
    (32, 'Credit_Mix_Good', 'int'),
    (33, 'Credit_Mix_Standard', 'int'),
    (34, 'Payment_of_Min_Amount_No', 'int'),
    (35, 'Payment_of_Min_Amount_Yes', 'int'),
    (36, 'Payment_Behaviour_High_spent_Large_value_payments', 'int'),
    (37, 'Payment_Behaviour_High_spent_Medium_value_payments', 'int'),
    (38, 'Payment_Behaviour_High_spent_Small_value_payments', 'int'),
    (39, 'Payment_Behaviour_Low_spent_Large_value_payments', 'int'),
    (40, 'Payment_Behaviour_Low_spent_Medium_value_payments', 'int'),
    (41, 'Payment_Behaviour_Low_spent_Small_value_payments', 'int')
) AS layout(position, "column", type)
