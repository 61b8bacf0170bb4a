SELECT batch_id, COUNT(*) AS rows
FROM clean_subscribers
GROUP BY batch_id
ORDER BY batch_id
