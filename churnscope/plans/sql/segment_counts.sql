SELECT
    contract,
    internet_service,
    payment_method,
    COUNT(*) AS customers,
    COUNT(*) FILTER (WHERE churn = 'Yes') AS churned,
    COUNT(*) FILTER (WHERE churn = 'No') AS active,
    CAST(SUM(monthly_charges) FILTER (WHERE churn = 'No') AS DOUBLE) AS active_mrr
FROM clean_subscribers
GROUP BY contract, internet_service, payment_method
