WITH months AS (
    SELECT strftime(m, '%Y-%m-%d') AS month
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS t(m)
)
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
WHERE snapshot_date IN (SELECT month FROM months)
