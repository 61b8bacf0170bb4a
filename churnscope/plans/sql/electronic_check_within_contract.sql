WITH sides AS (
    SELECT
        contract,
        COUNT(*) FILTER (WHERE payment_method = 'Electronic check') AS n_e,
        COUNT(*) FILTER (WHERE payment_method = 'Electronic check' AND churn = 'Yes') AS c_e,
        COUNT(*) AS n,
        COUNT(*) FILTER (WHERE churn = 'Yes') AS c
    FROM clean_subscribers
    GROUP BY contract
),
rates AS (
    SELECT contract, n_e, n - n_e AS n_o,
           100.0::DOUBLE * c_e / NULLIF(n_e, 0) AS rate_e,
           100.0::DOUBLE * (c - c_e) / NULLIF(n - n_e, 0) AS rate_o
    FROM sides
)
SELECT
    contract,
    n_e AS echeck_customers,
    ROUND(rate_e, 1) AS echeck_churn_rate_pct,
    n_o AS other_customers,
    ROUND(rate_o, 1) AS other_churn_rate_pct,
    ROUND(rate_e - rate_o, 1) AS gap_pct_points
FROM rates
ORDER BY contract ASC NULLS LAST
