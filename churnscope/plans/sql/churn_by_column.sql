SELECT
    dimension,
    level,
    COUNT(*) AS customers,
    COUNT(*) FILTER (WHERE churn = 'Yes') AS churned,
    ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*), 1) AS churn_rate_pct
FROM (
    SELECT 'paperless_billing' AS dimension, paperless_billing AS level, churn FROM clean_subscribers
    UNION ALL
    SELECT 'senior_citizen', CAST(senior_citizen AS VARCHAR), churn FROM clean_subscribers
) AS every_level
GROUP BY dimension, level
ORDER BY dimension, churn_rate_pct DESC NULLS LAST, level ASC NULLS LAST
