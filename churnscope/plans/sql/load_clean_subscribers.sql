SELECT
    customer_id, gender, senior_citizen, has_partner, has_dependents, tenure, phone_service,
    multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support,
    streaming_tv, streaming_movies, contract, paperless_billing, payment_method, monthly_charges,
    total_charges, churn, batch_id, loaded_at
FROM clean_subscribers
