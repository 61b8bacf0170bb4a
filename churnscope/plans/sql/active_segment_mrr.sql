SELECT
    contract,
    internet_service,
    payment_method,
    COUNT(*) AS active_customers,
    ROUND(CAST(SUM(monthly_charges) AS DOUBLE), 2) AS active_mrr
FROM clean_subscribers
WHERE churn = 'No'
GROUP BY contract, internet_service, payment_method
