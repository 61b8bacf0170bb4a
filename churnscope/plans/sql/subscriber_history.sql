WITH records AS (
    SELECT customer_id, extracted_at, MAX(contract) AS contract, MAX(internet_service) AS internet_service,
           MAX(payment_method) AS payment_method, MAX(monthly_charges) AS monthly_charges, MAX(churn) AS churn
    FROM clean_subscribers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, extracted_at
),
marked AS (
    SELECT *, LAG(extracted_at) OVER w IS NULL
           OR contract IS DISTINCT FROM LAG(contract) OVER w
           OR internet_service IS DISTINCT FROM LAG(internet_service) OVER w
           OR payment_method IS DISTINCT FROM LAG(payment_method) OVER w
           OR monthly_charges IS DISTINCT FROM LAG(monthly_charges) OVER w
           OR churn IS DISTINCT FROM LAG(churn) OVER w AS begins
    FROM records
    WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
),
islands AS (
    SELECT *, SUM(CAST(begins AS BIGINT)) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS island
    FROM marked
),
spans AS (
    SELECT customer_id, island, MIN(extracted_at) AS valid_from, contract, internet_service, payment_method,
           monthly_charges, churn, COUNT(*) AS records
    FROM islands
    GROUP BY ALL
)
SELECT customer_id, valid_from, LEAD(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       contract, internet_service, payment_method, monthly_charges, churn, records
FROM spans
