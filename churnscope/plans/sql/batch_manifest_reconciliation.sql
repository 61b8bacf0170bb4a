WITH arrived AS (
    SELECT batch_id, COUNT(*) AS actual_rows FROM subscriber_extract GROUP BY batch_id
),
joined AS (
    SELECT COALESCE(m.batch_id, a.batch_id) AS batch_id, m.file_name, m.declared_rows,
           COALESCE(a.actual_rows, 0) AS actual_rows
    FROM extract_batches m
    FULL OUTER JOIN arrived a ON a.batch_id = m.batch_id
)
SELECT
    batch_id, file_name, declared_rows, actual_rows,
    actual_rows - declared_rows AS difference,
    CASE WHEN declared_rows IS NULL THEN 'UNDECLARED'
         WHEN actual_rows - declared_rows = 0 THEN 'MATCH'
         ELSE 'MISMATCH' END AS status
FROM joined
ORDER BY batch_id
