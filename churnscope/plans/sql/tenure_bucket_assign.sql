SELECT
    tenure,
    CASE
        WHEN tenure <= 3 THEN '0-3 months'
        WHEN tenure <= 12 THEN '4-12 months'
        WHEN tenure <= 24 THEN '13-24 months'
        ELSE '25+ months'
    END AS tenure_bucket,
    COUNT(*) AS rows
FROM clean_subscribers
GROUP BY tenure
ORDER BY tenure ASC NULLS LAST
