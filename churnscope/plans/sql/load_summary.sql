SELECT
    COUNT(*) AS total_customers,
    COUNT(*) FILTER (WHERE churn = 'Yes') AS churned_customers,
    COUNT(*) FILTER (WHERE total_charges IS NULL) AS rows_with_blank_total_charges
FROM clean_subscribers
