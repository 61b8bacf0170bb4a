SELECT
    dimension,
    level,
    COUNT(*) AS churned_customers,
    ROUND(CAST(AVG(tenure * monthly_charges) AS DOUBLE), 2) AS avg_realized_ltv,
    ROUND(AVG(tenure), 1) AS avg_tenure_months
FROM (
    SELECT 'payment_method' AS dimension, payment_method AS level, tenure, monthly_charges, churn FROM clean_subscribers
    UNION ALL
    SELECT 'internet_service', internet_service, tenure, monthly_charges, churn FROM clean_subscribers
) AS every_level
WHERE churn = 'Yes'
GROUP BY dimension, level
ORDER BY dimension, avg_realized_ltv ASC NULLS LAST, level ASC NULLS LAST
