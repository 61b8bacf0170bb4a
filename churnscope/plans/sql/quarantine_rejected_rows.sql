WITH known AS (
    SELECT
        c.*,
        c.contract IN (SELECT level FROM level_catalog WHERE column_name = 'contract') AS contract_known,
        c.internet_service IN (SELECT level FROM level_catalog WHERE column_name = 'internet_service') AS internet_known,
        c.payment_method IN (SELECT level FROM level_catalog WHERE column_name = 'payment_method') AS payment_known
    FROM clean_subscribers c
),
reasons AS (
    SELECT
        customer_id, batch_id, loaded_at,
        list_sort(list_filter([
            CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
            CASE WHEN churn IS NULL OR churn NOT IN ('Yes', 'No') THEN 'bad_churn' END,
            CASE WHEN monthly_charges IS NULL OR monthly_charges < 0 THEN 'bad_monthly_charges' END,
            CASE WHEN tenure IS NULL OR tenure < 0 THEN 'bad_tenure' END,
            CASE WHEN senior_citizen IS NULL OR senior_citizen NOT IN (0, 1) THEN 'bad_senior_citizen' END,
            CASE WHEN total_charges IS NULL AND tenure IS NOT NULL AND tenure <> 0 THEN 'bad_total_charges' END,
            CASE WHEN contract_known IS NOT TRUE THEN 'bad_contract' END,
            CASE WHEN internet_known IS NOT TRUE THEN 'bad_internet_service' END,
            CASE WHEN payment_known IS NOT TRUE THEN 'bad_payment_method' END
        ], lambda x: x IS NOT NULL)) AS reasons
    FROM known
)
SELECT customer_id, batch_id, loaded_at, reasons
FROM reasons
WHERE len(reasons) > 0
