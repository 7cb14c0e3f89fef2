SELECT CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snapshot_date, CAST(COUNT(*) AS BIGINT) AS rows
FROM lms_loan_daily
GROUP BY 1
