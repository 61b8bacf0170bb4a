WITH levels AS (
    SELECT 'contract' AS dimension, contract AS level, churn FROM clean_subscribers
    UNION ALL
    SELECT 'internet_service', internet_service, churn FROM clean_subscribers
    UNION ALL
    SELECT 'payment_method', payment_method, churn FROM clean_subscribers
)
SELECT
    dimension,
    level,
    COUNT(*) AS customers,
    COUNT(*) FILTER (WHERE churn = 'Yes') AS churned,
    ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*), 1) AS churn_rate_pct
FROM levels
GROUP BY dimension, level
ORDER BY dimension, churn_rate_pct DESC NULLS LAST, level ASC NULLS LAST
