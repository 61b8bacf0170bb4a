WITH pairs AS (
    SELECT 'gender' AS column_name, gender AS value FROM clean_subscribers
    UNION ALL SELECT 'senior_citizen', CAST(senior_citizen AS VARCHAR) FROM clean_subscribers
    UNION ALL SELECT 'has_partner', has_partner FROM clean_subscribers
    UNION ALL SELECT 'has_dependents', has_dependents FROM clean_subscribers
    UNION ALL SELECT 'phone_service', phone_service FROM clean_subscribers
    UNION ALL SELECT 'multiple_lines', multiple_lines FROM clean_subscribers
    UNION ALL SELECT 'internet_service', internet_service FROM clean_subscribers
    UNION ALL SELECT 'online_security', online_security FROM clean_subscribers
    UNION ALL SELECT 'online_backup', online_backup FROM clean_subscribers
    UNION ALL SELECT 'device_protection', device_protection FROM clean_subscribers
    UNION ALL SELECT 'tech_support', tech_support FROM clean_subscribers
    UNION ALL SELECT 'streaming_tv', streaming_tv FROM clean_subscribers
    UNION ALL SELECT 'streaming_movies', streaming_movies FROM clean_subscribers
    UNION ALL SELECT 'contract', contract FROM clean_subscribers
    UNION ALL SELECT 'paperless_billing', paperless_billing FROM clean_subscribers
    UNION ALL SELECT 'payment_method', payment_method FROM clean_subscribers
    UNION ALL SELECT 'churn', churn FROM clean_subscribers
)
SELECT p.column_name, p.value, COUNT(*) AS rows
FROM pairs p
WHERE p.value IS NOT NULL
  AND p.column_name IN (SELECT column_name FROM level_catalog)
  AND NOT EXISTS (
      SELECT 1 FROM level_catalog l WHERE l.column_name = p.column_name AND l.level = p.value
  )
GROUP BY p.column_name, p.value
ORDER BY p.column_name, rows DESC, p.value
