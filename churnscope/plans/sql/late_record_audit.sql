-- Late rows landed more than 7 days after capture; a late row is behind a
-- newer capture when an earlier batch (by first landed row, then id) already
-- held a later capture of the same customer.
WITH starts AS (
    SELECT batch_id, MIN(loaded_at) AS batch_start
    FROM clean_subscribers
    GROUP BY batch_id
),
per_batch AS (
    SELECT customer_id, batch_id, MAX(extracted_at) AS batch_newest
    FROM clean_subscribers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, batch_id
),
prior AS (
    SELECT
        p.customer_id,
        p.batch_id,
        MAX(p.batch_newest) OVER (
            PARTITION BY p.customer_id
            ORDER BY s.batch_start, p.batch_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS earlier_newest
    FROM per_batch p
    JOIN starts s USING (batch_id)
),
flagged AS (
    SELECT
        c.batch_id,
        c.extracted_at,
        epoch_us(c.loaded_at) - epoch_us(c.extracted_at) AS lag_us,
        epoch_us(c.loaded_at) - epoch_us(c.extracted_at) > CAST(7 AS BIGINT) * 86400 * 1000000 AS is_late,
        p.earlier_newest
    FROM clean_subscribers c
    LEFT JOIN prior p ON p.customer_id = c.customer_id AND p.batch_id = c.batch_id
),
counts AS (
    SELECT
        batch_id,
        COUNT(*) AS rows,
        COUNT(*) FILTER (WHERE is_late) AS late_rows,
        COUNT(*) FILTER (WHERE is_late AND earlier_newest > extracted_at) AS late_rows_behind_newer,
        MAX(lag_us) AS max_lag_us
    FROM flagged
    GROUP BY batch_id
)
SELECT
    c.batch_id,
    b.file_name,
    CAST(c.rows AS BIGINT) AS rows,
    CAST(c.late_rows AS BIGINT) AS late_rows,
    ROUND(100.0::DOUBLE * c.late_rows / c.rows, 1) AS late_pct,
    CAST(c.late_rows_behind_newer AS BIGINT) AS late_rows_behind_newer,
    ROUND(c.max_lag_us / 86400000000.0::DOUBLE, 2) AS max_lag_days
FROM counts c
LEFT JOIN extract_batches b USING (batch_id)
ORDER BY c.batch_id
