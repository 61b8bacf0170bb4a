-- The seven checks over the newest record per customer (latest capture, then
-- load time, then batch; remaining ties go to the larger state values). The
-- row count is expected to equal the distinct non-null ids of the landed rows.
WITH latest AS (
    SELECT *
    FROM clean_subscribers
    WHERE customer_id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY customer_id
        ORDER BY extracted_at DESC, loaded_at DESC, batch_id DESC,
            tenure DESC NULLS LAST,
            contract DESC NULLS LAST,
            internet_service DESC NULLS LAST,
            payment_method DESC NULLS LAST,
            monthly_charges DESC NULLS LAST,
            total_charges DESC NULLS LAST,
            churn DESC NULLS LAST,
            senior_citizen DESC NULLS LAST
    ) = 1
),
counts AS (
    SELECT
        COUNT(*) AS rows,
        COUNT(*) - COUNT(DISTINCT customer_id) AS duplicate_ids,
        COUNT(*) FILTER (WHERE churn IS NOT NULL AND churn NOT IN ('Yes', 'No')) AS bad_churn,
        COUNT(*) FILTER (WHERE monthly_charges < 0 OR monthly_charges IS NULL) AS bad_charge,
        COUNT(*) FILTER (WHERE tenure < 0 OR tenure IS NULL) AS bad_tenure,
        COUNT(*) FILTER (WHERE senior_citizen IS NOT NULL AND senior_citizen NOT IN (0, 1)) AS bad_senior,
        COUNT(*) FILTER (WHERE total_charges IS NULL AND tenure IS NOT NULL AND tenure <> 0) AS bad_total
    FROM latest
),
expected AS (
    SELECT COUNT(DISTINCT customer_id) AS expected_rows FROM clean_subscribers
),
checks AS (
    SELECT 1 AS o, 'row_count_matches_expected' AS check_name, d.expected_rows AS expected, c.rows AS actual FROM counts c, expected d
    UNION ALL SELECT 2, 'no_duplicate_customer_id', 0, duplicate_ids FROM counts
    UNION ALL SELECT 3, 'churn_is_yes_or_no', 0, bad_churn FROM counts
    UNION ALL SELECT 4, 'monthly_charges_non_negative_and_not_null', 0, bad_charge FROM counts
    UNION ALL SELECT 5, 'tenure_non_negative_and_not_null', 0, bad_tenure FROM counts
    UNION ALL SELECT 6, 'senior_citizen_is_0_or_1', 0, bad_senior FROM counts
    UNION ALL SELECT 7, 'total_charges_null_only_for_new_signups', 0, bad_total FROM counts
)
SELECT
    check_name,
    CAST(expected AS BIGINT) AS expected,
    CAST(actual AS BIGINT) AS actual,
    CASE WHEN actual = expected THEN 'PASS' ELSE 'FAIL' END AS result
FROM checks
ORDER BY o
