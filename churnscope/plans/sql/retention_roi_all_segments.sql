WITH candidates AS (
    SELECT
        contract,
        internet_service,
        payment_method,
        COUNT(*) FILTER (WHERE churn = 'No') AS active_customers,
        CAST(SUM(monthly_charges) FILTER (WHERE churn = 'No') AS DOUBLE) AS active_mrr,
        COUNT(*) FILTER (WHERE churn = 'Yes') / CAST(COUNT(*) AS DOUBLE) AS churn_rate
    FROM clean_subscribers
    WHERE contract IS NOT NULL AND internet_service IS NOT NULL AND payment_method IS NOT NULL
    GROUP BY contract, internet_service, payment_method
    HAVING COUNT(*) >= 50 AND COUNT(*) FILTER (WHERE churn = 'No') > 0
),
targets AS (
    SELECT contract, internet_service, payment_method, active_customers, active_mrr, churn_rate,
           active_mrr / active_customers AS avg_monthly_bill
    FROM candidates
),
top_segment AS (
    SELECT *
    FROM targets
    ORDER BY active_mrr * churn_rate * 12 DESC NULLS LAST,
             contract ASC NULLS LAST, internet_service ASC NULLS LAST, payment_method ASC NULLS LAST
    LIMIT 1
),
campaign AS (
    SELECT contract, internet_service, payment_method, active_customers, churn_rate, avg_monthly_bill,
           active_customers * churn_rate AS expected_churners_per_year,
           active_customers * 50.0::DOUBLE AS campaign_cost
    FROM top_segment
)
SELECT
    t.contract, t.internet_service, t.payment_method, s.scenario_id, t.active_customers,
    ROUND(t.active_customers * s.cost_per_customer, 2) AS campaign_cost,
    ROUND(t.active_customers * t.churn_rate * (s.effectiveness_pct / 100.0::DOUBLE), 0) AS customers_retained,
    ROUND(t.active_customers * t.churn_rate * (s.effectiveness_pct / 100.0::DOUBLE) * t.avg_monthly_bill * s.horizon_months, 2) AS revenue_saved,
    ROUND(t.active_customers * t.churn_rate * (s.effectiveness_pct / 100.0::DOUBLE) * t.avg_monthly_bill * s.horizon_months
          - t.active_customers * s.cost_per_customer, 2) AS net_benefit,
    ROUND(100.0::DOUBLE * (t.active_customers * t.churn_rate * (s.effectiveness_pct / 100.0::DOUBLE) * t.avg_monthly_bill * s.horizon_months
          - t.active_customers * s.cost_per_customer) / NULLIF(t.active_customers * s.cost_per_customer, 0), 1) AS roi_pct,
    ROUND(100.0::DOUBLE * (t.active_customers * s.cost_per_customer)
          / NULLIF(t.active_customers * t.churn_rate * t.avg_monthly_bill * s.horizon_months, 0), 1) AS breakeven_effectiveness_pct
FROM targets t
CROSS JOIN retention_scenarios s
ORDER BY t.contract ASC NULLS LAST, t.internet_service ASC NULLS LAST, t.payment_method ASC NULLS LAST, s.scenario_id
