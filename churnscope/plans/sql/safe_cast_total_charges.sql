SELECT
    TotalCharges AS raw_value,
    CASE
        WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(trim(TotalCharges) AS DOUBLE)
    END AS parsed,
    COUNT(*) AS rows
FROM subscriber_extract
GROUP BY TotalCharges
