WITH records AS (
    SELECT customer_id, COUNT(*) AS copies
    FROM clean_subscribers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, gender, senior_citizen, has_partner, has_dependents, tenure, phone_service,
             multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support,
             streaming_tv, streaming_movies, contract, paperless_billing, payment_method, monthly_charges,
             total_charges, churn, batch_id, loaded_at
)
SELECT customer_id, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_records
FROM records
GROUP BY customer_id
HAVING SUM(copies) >= 2
