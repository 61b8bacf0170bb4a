WITH counts AS (
    SELECT
        batch_id,
        COUNT(*) AS rows,
        COUNT(*) - COUNT(DISTINCT customer_id) AS duplicate_ids,
        COUNT(*) FILTER (WHERE churn IS NOT NULL AND churn NOT IN ('Yes', 'No')) AS bad_churn,
        COUNT(*) FILTER (WHERE monthly_charges < 0 OR monthly_charges IS NULL) AS bad_charge,
        COUNT(*) FILTER (WHERE tenure < 0 OR tenure IS NULL) AS bad_tenure,
        COUNT(*) FILTER (WHERE senior_citizen IS NOT NULL AND senior_citizen NOT IN (0, 1)) AS bad_senior,
        COUNT(*) FILTER (WHERE total_charges IS NULL AND tenure IS NOT NULL AND tenure <> 0) AS bad_total
    FROM clean_subscribers
    GROUP BY batch_id
),
manifest AS (
    SELECT DISTINCT ON (batch_id) batch_id, declared_rows FROM extract_batches
),
checks AS (
    SELECT c.batch_id, 1 AS o, 'row_count_matches_expected' AS check_name, m.declared_rows AS expected, c.rows AS actual
    FROM counts c LEFT JOIN manifest m ON m.batch_id = c.batch_id
    UNION ALL SELECT batch_id, 2, 'no_duplicate_customer_id', 0, duplicate_ids FROM counts
    UNION ALL SELECT batch_id, 3, 'churn_is_yes_or_no', 0, bad_churn FROM counts
    UNION ALL SELECT batch_id, 4, 'monthly_charges_non_negative_and_not_null', 0, bad_charge FROM counts
    UNION ALL SELECT batch_id, 5, 'tenure_non_negative_and_not_null', 0, bad_tenure FROM counts
    UNION ALL SELECT batch_id, 6, 'senior_citizen_is_0_or_1', 0, bad_senior FROM counts
    UNION ALL SELECT batch_id, 7, 'total_charges_null_only_for_new_signups', 0, bad_total FROM counts
)
SELECT
    batch_id,
    check_name,
    CAST(expected AS BIGINT) AS expected,
    CAST(actual AS BIGINT) AS actual,
    CASE WHEN expected IS NULL THEN 'UNKNOWN' WHEN actual = expected THEN 'PASS' ELSE 'FAIL' END AS result
FROM checks
ORDER BY batch_id, o
