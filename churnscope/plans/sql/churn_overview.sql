SELECT
    COUNT(*) AS total_customers,
    COUNT(*) FILTER (WHERE churn = 'Yes') AS churned_customers,
    ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE churn = 'Yes') / NULLIF(COUNT(*), 0), 1) AS churn_rate_pct
FROM clean_subscribers
