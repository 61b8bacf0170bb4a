-- Newest record per customer: latest capture, then load time, then batch;
-- remaining ties go to the larger state values, column by column.
WITH latest AS (
    SELECT *
    FROM clean_subscribers
    WHERE customer_id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY customer_id
        ORDER BY extracted_at DESC, loaded_at DESC, batch_id DESC,
            tenure DESC NULLS LAST,
            contract DESC NULLS LAST,
            internet_service DESC NULLS LAST,
            payment_method DESC NULLS LAST,
            monthly_charges DESC NULLS LAST,
            total_charges DESC NULLS LAST,
            churn DESC NULLS LAST,
            senior_citizen DESC NULLS LAST
    ) = 1
)
SELECT
    COUNT(*) AS total_customers,
    COUNT(*) FILTER (WHERE churn = 'Yes') AS churned_customers,
    ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE churn = 'Yes') / NULLIF(COUNT(*), 0), 1) AS churn_rate_pct,
    ROUND(CAST(SUM(monthly_charges) FILTER (WHERE churn = 'No') AS DOUBLE), 2) AS current_mrr,
    ROUND(CAST(SUM(monthly_charges) FILTER (WHERE churn = 'Yes') AS DOUBLE), 2) AS mrr_lost_to_churn
FROM latest
