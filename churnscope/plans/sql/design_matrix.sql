SELECT
    customer_id,
    CAST(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS churn,
    CASE WHEN contract = 'One year' THEN 1.0 ELSE 0.0 END::DOUBLE AS contract_one_year,
    CASE WHEN contract = 'Month-to-month' THEN 1.0 ELSE 0.0 END::DOUBLE AS contract_month_to_month,
    CASE WHEN internet_service = 'No' THEN 1.0 ELSE 0.0 END::DOUBLE AS internet_no,
    CASE WHEN internet_service = 'Fiber optic' THEN 1.0 ELSE 0.0 END::DOUBLE AS internet_fiber_optic,
    CASE WHEN payment_method = 'Bank transfer (automatic)' THEN 1.0 ELSE 0.0 END::DOUBLE AS payment_bank_transfer,
    CASE WHEN payment_method = 'Mailed check' THEN 1.0 ELSE 0.0 END::DOUBLE AS payment_mailed_check,
    CASE WHEN payment_method = 'Electronic check' THEN 1.0 ELSE 0.0 END::DOUBLE AS payment_electronic_check,
    tenure,
    CAST(monthly_charges AS DOUBLE) AS monthly_charges,
    senior_citizen
FROM clean_subscribers
WHERE contract IN (SELECT level FROM level_catalog WHERE column_name = 'contract')
  AND internet_service IN (SELECT level FROM level_catalog WHERE column_name = 'internet_service')
  AND payment_method IN (SELECT level FROM level_catalog WHERE column_name = 'payment_method')
  AND tenure IS NOT NULL AND monthly_charges IS NOT NULL AND senior_citizen IS NOT NULL
