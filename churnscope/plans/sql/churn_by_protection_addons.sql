-- Internet customers by how many of the four protective add-ons they have.
SELECT
    CAST(
        (CASE WHEN online_security = 'Yes' THEN 1 ELSE 0 END)
        + (CASE WHEN online_backup = 'Yes' THEN 1 ELSE 0 END)
        + (CASE WHEN device_protection = 'Yes' THEN 1 ELSE 0 END)
        + (CASE WHEN tech_support = 'Yes' THEN 1 ELSE 0 END)
    AS INTEGER) AS addons,
    COUNT(*) AS customers,
    COUNT(*) FILTER (WHERE churn = 'Yes') AS churned,
    ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*), 1) AS churn_rate_pct
FROM clean_subscribers
WHERE internet_service IS NOT NULL AND internet_service <> 'No'
GROUP BY 1
ORDER BY addons
