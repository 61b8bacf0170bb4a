WITH counts AS (
    SELECT
        COUNT(*) FILTER (WHERE payment_method = 'Electronic check') AS n_g,
        COUNT(*) FILTER (WHERE payment_method = 'Electronic check' AND churn = 'Yes') AS c_g,
        COUNT(*) FILTER (WHERE payment_method = 'Electronic check' AND churn = 'No') AS r_g,
        COUNT(*) AS n,
        COUNT(*) FILTER (WHERE churn = 'Yes') AS c,
        COUNT(*) FILTER (WHERE churn = 'No') AS r
    FROM clean_subscribers
),
groups AS (
    SELECT n_g, c_g, r_g, n - n_g AS n_r, c - c_g AS c_r, r - r_g AS r_r,
           CAST(n AS DOUBLE) AS big_n, CAST(c AS DOUBLE) AS big_c, CAST(r AS DOUBLE) AS big_a
    FROM counts
),
expected AS (
    SELECT *,
        n_g * big_c / big_n AS ec_g, n_g * big_a / big_n AS er_g,
        n_r * big_c / big_n AS ec_r, n_r * big_a / big_n AS er_r
    FROM groups
),
stat AS (
    SELECT *,
        CASE WHEN n_g > 0 AND n_r > 0 AND ec_g <> 0 AND er_g <> 0 AND ec_r <> 0 AND er_r <> 0 THEN
            (POWER(c_g - ec_g, 2) / ec_g + POWER(r_g - er_g, 2) / er_g)
            + (POWER(c_r - ec_r, 2) / ec_r + POWER(r_r - er_r, 2) / er_r)
        END AS chi2
    FROM expected
)
SELECT
    'Electronic check vs. all other payment methods' AS comparison,
    n_g AS group_n,
    ROUND(100.0::DOUBLE * c_g / NULLIF(n_g, 0), 1) AS group_churn_rate_pct,
    ROUND(100.0::DOUBLE * c_r / NULLIF(n_r, 0), 1) AS comparison_group_churn_rate_pct,
    ROUND(chi2, 2) AS chi2_statistic,
    3.841::DOUBLE AS critical_value_alpha_0_05,
    CASE WHEN chi2 > 3.841 THEN 'Significant (p < 0.05)' ELSE 'Not significant' END AS result
FROM stat
