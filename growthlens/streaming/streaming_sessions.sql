-- Sessions per user: a new session starts when more than 30 minutes pass since the user's previous event.
WITH ordered AS (
    SELECT distinct_id, timezone('UTC', time) AS t,
           lag(timezone('UTC', time)) OVER (PARTITION BY distinct_id ORDER BY time) AS prev
    FROM product_events WHERE time IS NOT NULL
), marked AS (
    SELECT *, SUM(CASE WHEN prev IS NULL OR t - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY distinct_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM ordered
)
SELECT distinct_id, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS events
FROM marked
GROUP BY distinct_id, sid
