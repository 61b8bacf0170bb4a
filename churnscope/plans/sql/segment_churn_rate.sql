SELECT
    contract,
    internet_service,
    payment_method,
    COUNT(*) AS segment_size,
    COUNT(*) FILTER (WHERE churn = 'Yes') / CAST(COUNT(*) AS DOUBLE) AS churn_rate
FROM clean_subscribers
GROUP BY contract, internet_service, payment_method
HAVING COUNT(*) >= 50
