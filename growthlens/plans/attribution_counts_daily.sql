-- Entries and attributed entries per UTC day, report type and event name.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, report_type, name,
       COUNT(*) AS entries, COUNT(*) FILTER (WHERE attributed) AS attributed
FROM attribution_log
GROUP BY 1, 2, 3
