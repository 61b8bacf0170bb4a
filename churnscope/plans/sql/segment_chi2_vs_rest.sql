WITH totals AS (
    SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE churn = 'Yes') AS c, COUNT(*) FILTER (WHERE churn = 'No') AS r
    FROM clean_subscribers
),
segments AS (
    SELECT contract, internet_service, payment_method, COUNT(*) AS n_g,
           COUNT(*) FILTER (WHERE churn = 'Yes') AS c_g, COUNT(*) FILTER (WHERE churn = 'No') AS r_g
    FROM clean_subscribers
    WHERE contract IS NOT NULL AND internet_service IS NOT NULL AND payment_method IS NOT NULL
    GROUP BY contract, internet_service, payment_method
    HAVING COUNT(*) >= 50
),
expected AS (
    SELECT s.*, t.n, t.c, t.r,
        n_g * CAST(t.c AS DOUBLE) / CAST(t.n AS DOUBLE) AS ec_g, n_g * CAST(t.r AS DOUBLE) / CAST(t.n AS DOUBLE) AS er_g,
        (t.n - n_g) * CAST(t.c AS DOUBLE) / CAST(t.n AS DOUBLE) AS ec_r, (t.n - n_g) * CAST(t.r AS DOUBLE) / CAST(t.n AS DOUBLE) AS er_r
    FROM segments s CROSS JOIN totals t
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
    contract, internet_service, payment_method,
    n_g AS group_n,
    ROUND(100.0::DOUBLE * c_g / NULLIF(n_g, 0), 1) AS group_churn_rate_pct,
    ROUND(100.0::DOUBLE * (c - c_g) / NULLIF(n - n_g, 0), 1) AS comparison_group_churn_rate_pct,
    ROUND(chi2, 2) AS chi2_statistic,
    CASE WHEN chi2 > 3.841 THEN 'Significant (p < 0.05)' ELSE 'Not significant' END AS result
FROM stat
ORDER BY chi2_statistic DESC NULLS LAST, contract ASC NULLS LAST, internet_service ASC NULLS LAST, payment_method ASC NULLS LAST
