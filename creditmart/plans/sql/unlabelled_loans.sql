WITH months AS (
    SELECT strftime(m, '%Y-%m-%d') AS month
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS t(m)
),
landed AS (
    SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date
    FROM lms_loan_daily
    WHERE snapshot_date IN (SELECT month FROM months)
),
ledger AS (
    SELECT
        loan_id,
        COALESCE(CASE WHEN regexp_full_match(installment_num, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(installment_num AS DOUBLE)) AS INTEGER) END, 0) AS installment,
        snapshot_date IN (SELECT month FROM months) AS landed
    FROM lms_loan_daily
)
SELECT
    loan_id,
    MAX(installment) AS last_installment,
    CASE WHEN bool_or(installment = 6) THEN 'not_landed' WHEN MAX(installment) > 6 THEN 'skipped' ELSE 'not_reached' END AS reason
FROM ledger
GROUP BY loan_id
HAVING NOT COALESCE(bool_or(installment = 6 AND landed), FALSE)
