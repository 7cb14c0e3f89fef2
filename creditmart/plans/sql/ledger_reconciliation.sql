WITH months AS (
    SELECT strftime(m, '%Y-%m-%d') AS month
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS t(m)
),
landed AS (
    SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date
    FROM lms_loan_daily
    WHERE snapshot_date IN (SELECT month FROM months)
),
amounts AS (
    SELECT *,
        CASE WHEN regexp_full_match(installment_num, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(installment_num AS DOUBLE)) AS INTEGER) END AS installment,
        CASE WHEN regexp_full_match(due_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(due_amt AS DECIMAL(30, 2)) END AS due,
        CASE WHEN regexp_full_match(paid_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(paid_amt AS DECIMAL(30, 2)) END AS paid,
        CASE WHEN regexp_full_match(overdue_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(overdue_amt AS DECIMAL(30, 2)) END AS overdue
    FROM landed
),
judged AS (
    SELECT *,
        CASE
            WHEN installment IS NULL OR due IS NULL OR paid IS NULL OR overdue IS NULL THEN 'unreadable'
            WHEN installment <= 0 THEN NULL
            WHEN (loan_id, installment - 1) NOT IN (SELECT (loan_id, installment) FROM amounts WHERE installment IS NOT NULL AND overdue IS NOT NULL) THEN 'no_previous'
            WHEN (loan_id, installment - 1, overdue - due + paid) NOT IN (SELECT (loan_id, installment, overdue) FROM amounts WHERE installment IS NOT NULL AND overdue IS NOT NULL) THEN 'differs'
        END AS reason
    FROM amounts
)
SELECT loan_id, CAST(snapshot_date AS DATE) AS snapshot_date, installment_num, due_amt, paid_amt, overdue_amt, reason
FROM judged
WHERE reason IS NOT NULL
