SELECT
    contract,
    COUNT(*) AS customers,
    ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*), 1) AS churn_rate_pct
FROM clean_subscribers
GROUP BY contract
ORDER BY churn_rate_pct DESC NULLS LAST, contract ASC NULLS LAST
