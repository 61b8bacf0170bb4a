SELECT
    ROUND(CAST(SUM(monthly_charges) FILTER (WHERE churn = 'No') AS DOUBLE), 2) AS current_mrr,
    ROUND(CAST(SUM(monthly_charges) FILTER (WHERE churn = 'Yes') AS DOUBLE), 2) AS mrr_lost_to_churn,
    ROUND(100.0::DOUBLE * CAST(SUM(monthly_charges) FILTER (WHERE churn = 'Yes') AS DOUBLE)
          / NULLIF(CAST(SUM(monthly_charges) AS DOUBLE), 0), 1) AS pct_of_total_mrr_already_lost
FROM clean_subscribers
