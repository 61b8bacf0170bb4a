WITH newest AS (
    SELECT customer_id, MAX(contract) AS contract, MAX(tenure) AS tenure, MAX(churn) AS churn
    FROM (SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) AS age FROM clean_subscribers) AS aged
    WHERE customer_id IS NOT NULL AND age = 1
    GROUP BY customer_id
    HAVING MAX(tenure) >= 0 AND MAX(churn) IN ('Yes', 'No')
),
months AS (
    SELECT contract, CAST(UNNEST(RANGE(MAX(tenure) + 1)) AS INTEGER) AS month FROM newest GROUP BY contract
),
rated AS (
    SELECT m.contract, m.month, COUNT(*) AS at_risk,
           COUNT(*) FILTER (WHERE n.churn = 'Yes' AND n.tenure = m.month) AS churned
    FROM months AS m
    JOIN newest AS n ON n.contract IS NOT DISTINCT FROM m.contract AND n.tenure >= m.month
    GROUP BY m.contract, m.month
)
SELECT contract, month, at_risk, churned, churned / CAST(at_risk AS DOUBLE) AS monthly_churn_rate,
       PRODUCT(1 - churned / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY contract ORDER BY month) AS survival
FROM rated
ORDER BY contract ASC NULLS LAST, month
