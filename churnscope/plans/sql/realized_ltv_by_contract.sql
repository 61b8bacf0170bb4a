SELECT
    contract,
    COUNT(*) AS churned_customers,
    ROUND(CAST(AVG(tenure * monthly_charges) AS DOUBLE), 2) AS avg_realized_ltv,
    ROUND(AVG(tenure), 1) AS avg_tenure_months
FROM clean_subscribers
WHERE churn = 'Yes'
GROUP BY contract
ORDER BY avg_realized_ltv ASC NULLS LAST, contract ASC NULLS LAST
