SELECT
    COUNT(*) AS total_customers,
    COUNT(*) FILTER (WHERE churn = 'Yes') AS churned_customers,
    ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE churn = 'Yes') / NULLIF(COUNT(*), 0), 1) AS churn_rate_pct,
    ROUND(CAST(SUM(monthly_charges) FILTER (WHERE churn = 'No') AS DOUBLE), 2) AS current_mrr,
    ROUND(CAST(SUM(monthly_charges) FILTER (WHERE churn = 'Yes') AS DOUBLE), 2) AS mrr_lost_to_churn
FROM clean_subscribers
