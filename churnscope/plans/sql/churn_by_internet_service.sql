SELECT
    internet_service,
    COUNT(*) AS customers,
    ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*), 1) AS churn_rate_pct
FROM clean_subscribers
GROUP BY internet_service
ORDER BY churn_rate_pct DESC NULLS LAST, internet_service ASC NULLS LAST
