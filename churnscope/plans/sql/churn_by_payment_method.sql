SELECT
    payment_method,
    COUNT(*) AS customers,
    ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*), 1) AS churn_rate_pct
FROM clean_subscribers
GROUP BY payment_method
ORDER BY churn_rate_pct DESC NULLS LAST, payment_method ASC NULLS LAST
