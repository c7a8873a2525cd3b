-- Purchase entries of commerce reports from 1 to 23 February 2024 (half open), Los Angeles time, first 100.
SELECT log_id, name, strftime(timezone('America/Los_Angeles', "timestamp"), '%Y-%m-%d %H:%M:%S') AS local_time
FROM attribution_log
WHERE report_type = 'eo_commerce_event' AND name = 'PURCHASE'
  AND "timestamp" >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-02-23 00:00:00+00'
ORDER BY "timestamp", log_id
LIMIT 100
