-- Clean base rows of the subscriber extract: clean column names, the monthly
-- charge as an exact decimal, lifetime charges parsed only from plain numbers.
SELECT
    customerID AS customer_id,
    gender,
    SeniorCitizen AS senior_citizen,
    Partner AS has_partner,
    Dependents AS has_dependents,
    tenure,
    PhoneService AS phone_service,
    MultipleLines AS multiple_lines,
    InternetService AS internet_service,
    OnlineSecurity AS online_security,
    OnlineBackup AS online_backup,
    DeviceProtection AS device_protection,
    TechSupport AS tech_support,
    StreamingTV AS streaming_tv,
    StreamingMovies AS streaming_movies,
    Contract AS contract,
    PaperlessBilling AS paperless_billing,
    PaymentMethod AS payment_method,
    TRY_CAST(MonthlyCharges AS DECIMAL(12, 2)) AS monthly_charges,
    CASE
        WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(trim(TotalCharges) AS DOUBLE)
    END AS total_charges,
    Churn AS churn,
    batch_id,
    extracted_at,
    loaded_at
FROM subscriber_extract
