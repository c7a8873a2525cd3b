-- Daily deposit events per deposit type, with amounts parsed from plain numbers only.
WITH dep AS (
    SELECT time,
           CASE WHEN json_valid(properties) AND json_type(properties, '$.deposit_type') = 'VARCHAR'
                THEN json_extract_string(properties, '$.deposit_type') END AS deposit_type,
           CASE WHEN json_valid(properties)
                     AND json_type(properties, '$.amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN trim(json_extract_string(properties, '$.amount')) END AS amount_text
    FROM product_events
    WHERE event_name = 'account_deposit'
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(amount_text, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   THEN CAST(amount_text AS DOUBLE) END AS amount
    FROM dep
)
SELECT CAST(timezone('UTC', time) AS DATE) AS day, deposit_type, COUNT(*) AS deposits, COUNT(amount) AS parsed,
       SUM(amount) AS total_amount
FROM parsed
GROUP BY 1, 2
