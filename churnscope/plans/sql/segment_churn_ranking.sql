SELECT
    contract,
    internet_service,
    payment_method,
    COUNT(*) AS customers,
    ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*), 1) AS churn_rate_pct
FROM clean_subscribers
GROUP BY contract, internet_service, payment_method
HAVING COUNT(*) >= 50
ORDER BY churn_rate_pct DESC NULLS LAST,
         contract ASC NULLS LAST, internet_service ASC NULLS LAST, payment_method ASC NULLS LAST
LIMIT 15
