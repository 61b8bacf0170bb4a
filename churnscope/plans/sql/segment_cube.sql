WITH bucketed AS (
    SELECT
        CASE
            WHEN tenure <= 3 THEN '0-3 months'
            WHEN tenure <= 12 THEN '4-12 months'
            WHEN tenure <= 24 THEN '13-24 months'
            ELSE '25+ months'
        END AS tenure_bucket,
        contract, internet_service, payment_method, churn, monthly_charges
    FROM clean_subscribers
)
SELECT
    CASE GROUPING(tenure_bucket, contract, internet_service, payment_method)
        WHEN 15 THEN 'all'
        WHEN 7 THEN 'tenure_bucket'
        WHEN 11 THEN 'contract'
        WHEN 13 THEN 'internet_service'
        WHEN 14 THEN 'payment_method'
        WHEN 8 THEN 'segment'
    END AS grouping_set,
    tenure_bucket, contract, internet_service, payment_method,
    COUNT(*) AS customers,
    COUNT(*) FILTER (WHERE churn = 'Yes') AS churned,
    COUNT(*) FILTER (WHERE churn = 'No') AS active,
    CAST(SUM(monthly_charges) AS DOUBLE) AS mrr_all,
    CAST(SUM(monthly_charges) FILTER (WHERE churn = 'No') AS DOUBLE) AS mrr_active,
    CAST(SUM(monthly_charges) FILTER (WHERE churn = 'Yes') AS DOUBLE) AS mrr_lost
FROM bucketed
GROUP BY GROUPING SETS (
    (), (tenure_bucket), (contract), (internet_service), (payment_method),
    (contract, internet_service, payment_method)
)
