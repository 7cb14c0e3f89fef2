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
    snapshot_date
FROM lms_loan_daily
WHERE snapshot_date = '2024-07-01'
