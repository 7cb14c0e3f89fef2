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
)
SELECT t.dpd_threshold, s.mob, CAST(SUM(CASE WHEN s.dpd >= t.dpd_threshold THEN 1 ELSE 0 END) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS bad_rate
FROM silver_loans AS s, (VALUES (1), (30), (60), (90)) AS t(dpd_threshold)
WHERE s.loan_start_date < DATE '2025-01-01'
GROUP BY t.dpd_threshold, s.mob
