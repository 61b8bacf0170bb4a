WITH newest AS (
    SELECT customer_id, MAX(contract) AS contract, MAX(internet_service) AS internet_service,
           MAX(payment_method) AS payment_method, MAX(monthly_charges) AS monthly_charges, MAX(churn) AS churn
    FROM (SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) AS age FROM clean_subscribers) AS aged
    WHERE customer_id IS NOT NULL AND age = 1
    GROUP BY customer_id
),
echeck AS (
    SELECT contract, internet_service, COUNT(*) AS n, COUNT(*) FILTER (WHERE churn = 'No') AS active_customers,
           COALESCE(CAST(SUM(monthly_charges) FILTER (WHERE churn = 'No') AS DOUBLE), 0) AS active_mrr,
           COUNT(*) FILTER (WHERE churn = 'Yes') / CAST(COUNT(*) AS DOUBLE) AS rate
    FROM newest WHERE payment_method = 'Electronic check' GROUP BY ALL
),
automatic AS (
    SELECT contract, internet_service, COUNT(*) AS n, COUNT(*) FILTER (WHERE churn = 'Yes') / CAST(COUNT(*) AS DOUBLE) AS rate
    FROM newest WHERE payment_method IN ('Bank transfer (automatic)', 'Credit card (automatic)') GROUP BY ALL
)
SELECT contract, internet_service, active_customers, active_mrr, e.rate AS echeck_churn_rate, a.rate AS autopay_churn_rate,
       ROUND(active_mrr * 12 * (e.rate - a.rate), 2) AS annual_revenue_kept
FROM echeck AS e JOIN automatic AS a USING (contract, internet_service)
WHERE e.n >= 50 AND a.n >= 50
ORDER BY contract, internet_service
