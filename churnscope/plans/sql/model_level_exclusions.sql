WITH flags AS (
    SELECT
        contract IS NULL OR contract NOT IN (SELECT level FROM level_catalog WHERE column_name = 'contract') AS x_contract,
        internet_service IS NULL OR internet_service NOT IN (SELECT level FROM level_catalog WHERE column_name = 'internet_service') AS x_internet,
        payment_method IS NULL OR payment_method NOT IN (SELECT level FROM level_catalog WHERE column_name = 'payment_method') AS x_payment,
        tenure IS NULL AS x_tenure,
        monthly_charges IS NULL AS x_charge,
        senior_citizen IS NULL AS x_senior
    FROM clean_subscribers
),
counts AS (
    SELECT
        COUNT(*) FILTER (WHERE x_contract) AS c1,
        COUNT(*) FILTER (WHERE x_internet) AS c2,
        COUNT(*) FILTER (WHERE x_payment) AS c3,
        COUNT(*) FILTER (WHERE x_tenure) AS c4,
        COUNT(*) FILTER (WHERE x_charge) AS c5,
        COUNT(*) FILTER (WHERE x_senior) AS c6,
        COUNT(*) FILTER (WHERE x_contract OR x_internet OR x_payment OR x_tenure OR x_charge OR x_senior) AS c7
    FROM flags
)
SELECT column_name, excluded_rows FROM (
    SELECT 1 AS o, 'contract' AS column_name, c1 AS excluded_rows FROM counts
    UNION ALL SELECT 2, 'internet_service', c2 FROM counts
    UNION ALL SELECT 3, 'payment_method', c3 FROM counts
    UNION ALL SELECT 4, 'tenure', c4 FROM counts
    UNION ALL SELECT 5, 'monthly_charges', c5 FROM counts
    UNION ALL SELECT 6, 'senior_citizen', c6 FROM counts
    UNION ALL SELECT 7, 'any', c7 FROM counts
)
ORDER BY o
