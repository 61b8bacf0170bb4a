WITH tests AS (
    SELECT 1 AS test_order, 'Electronic check vs. all other payment methods' AS comparison,
           payment_method = 'Electronic check' AS in_group, churn
    FROM clean_subscribers
    UNION ALL
    SELECT 2, 'Fiber optic vs. all other internet service', internet_service = 'Fiber optic', churn
    FROM clean_subscribers
),
counts AS (
    SELECT test_order, comparison,
        COUNT(*) FILTER (WHERE in_group) AS n_g,
        COUNT(*) FILTER (WHERE in_group AND churn = 'Yes') AS c_g,
        COUNT(*) FILTER (WHERE in_group AND churn = 'No') AS r_g,
        COUNT(*) AS n,
        COUNT(*) FILTER (WHERE churn = 'Yes') AS c,
        COUNT(*) FILTER (WHERE churn = 'No') AS r
    FROM tests
    GROUP BY test_order, comparison
),
expected AS (
    SELECT *,
        n_g * CAST(c AS DOUBLE) / CAST(n AS DOUBLE) AS ec_g, n_g * CAST(r AS DOUBLE) / CAST(n AS DOUBLE) AS er_g,
        (n - n_g) * CAST(c AS DOUBLE) / CAST(n AS DOUBLE) AS ec_r, (n - n_g) * CAST(r AS DOUBLE) / CAST(n AS DOUBLE) AS er_r
    FROM counts
),
stat AS (
    SELECT *,
        CASE WHEN n_g > 0 AND n - n_g > 0 AND ec_g <> 0 AND er_g <> 0 AND ec_r <> 0 AND er_r <> 0 THEN
            (POWER(c_g - ec_g, 2) / ec_g + POWER(r_g - er_g, 2) / er_g)
            + (POWER((c - c_g) - ec_r, 2) / ec_r + POWER((r - r_g) - er_r, 2) / er_r)
        END AS chi2
    FROM expected
)
SELECT
    comparison,
    n_g AS group_n,
    ROUND(100.0::DOUBLE * c_g / NULLIF(n_g, 0), 1) AS group_churn_rate_pct,
    ROUND(100.0::DOUBLE * (c - c_g) / NULLIF(n - n_g, 0), 1) AS comparison_group_churn_rate_pct,
    ROUND(chi2, 2) AS chi2_statistic,
    3.841::DOUBLE AS critical_value_alpha_0_05,
    CASE WHEN chi2 > 3.841 THEN 'Significant (p < 0.05)' ELSE 'Not significant' END AS result
FROM stat
ORDER BY test_order
