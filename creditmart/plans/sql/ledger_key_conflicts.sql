WITH copies AS (
    SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date, COUNT(*) AS n
    FROM lms_loan_daily
    GROUP BY ALL
)
SELECT loan_id, snapshot_date, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM copies
GROUP BY loan_id, snapshot_date
HAVING SUM(n) > 1
