WITH levels AS (
    SELECT 'contract' AS dimension, contract AS level, churn FROM clean_subscribers
    UNION ALL
    SELECT 'internet_service', internet_service, churn FROM clean_subscribers
    UNION ALL
    SELECT 'payment_method', payment_method, churn FROM clean_subscribers
),
drivers AS (
    SELECT
        dimension,
        level,
        COUNT(*) AS customers,
        ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*), 1) AS churn_rate_pct
    FROM levels
    GROUP BY dimension, level
)
SELECT
    dimension,
    level,
    customers,
    churn_rate_pct,
    CASE WHEN churn_rate_pct = MAX(churn_rate_pct) OVER (PARTITION BY dimension) THEN 'Highest' ELSE 'Other' END AS highlight
FROM drivers
ORDER BY dimension, churn_rate_pct DESC NULLS LAST, level ASC NULLS LAST
