WITH catalog AS (
    SELECT DISTINCT column_name AS dimension, level, level_rank
    FROM level_catalog
    WHERE column_name IN ('contract', 'internet_service', 'payment_method')
),
totals AS (
    SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE churn = 'Yes') AS c, COUNT(*) FILTER (WHERE churn = 'No') AS r
    FROM clean_subscribers
),
levels AS (
    SELECT 'contract' AS dimension, contract AS level, churn FROM clean_subscribers
    UNION ALL SELECT 'internet_service', internet_service, churn FROM clean_subscribers
    UNION ALL SELECT 'payment_method', payment_method, churn FROM clean_subscribers
),
group_counts AS (
    SELECT dimension, level, COUNT(*) AS n_g,
           COUNT(*) FILTER (WHERE churn = 'Yes') AS c_g, COUNT(*) FILTER (WHERE churn = 'No') AS r_g
    FROM levels GROUP BY dimension, level
),
counts AS (
    SELECT k.dimension, k.level, k.level_rank,
           COALESCE(g.n_g, 0) AS n_g, COALESCE(g.c_g, 0) AS c_g, COALESCE(g.r_g, 0) AS r_g,
           t.n, t.c, t.r
    FROM catalog k
    LEFT JOIN group_counts g ON g.dimension = k.dimension AND g.level = k.level
    CROSS JOIN totals t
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
    dimension,
    level,
    n_g AS group_n,
    ROUND(100.0::DOUBLE * c_g / NULLIF(n_g, 0), 1) AS group_churn_rate_pct,
    ROUND(100.0::DOUBLE * (c - c_g) / NULLIF(n - n_g, 0), 1) AS comparison_group_churn_rate_pct,
    ROUND(chi2, 2) AS chi2_statistic,
    CASE WHEN chi2 > 3.841 THEN 'Significant (p < 0.05)' ELSE 'Not significant' END AS result
FROM stat
ORDER BY dimension, level_rank, level
