-- Each document's original referrer and the number of referral links followed; NULL for chains that loop.
WITH RECURSIVE docs AS (
    SELECT u_id, CASE WHEN referring_customer IN (SELECT u_id FROM customer_docs) THEN referring_customer END AS parent
    FROM customer_docs
), walk(u_id, cur, depth) AS (
    SELECT u_id, u_id, 0 FROM docs
    UNION ALL
    SELECT w.u_id, d.parent, w.depth + 1
    FROM walk w JOIN docs d ON d.u_id = w.cur
    WHERE d.parent IS NOT NULL AND w.depth < (SELECT COUNT(*) FROM docs)
), last AS (
    SELECT u_id, arg_max(cur, depth) AS cur, MAX(depth) AS depth FROM walk GROUP BY u_id
)
SELECT l.u_id, CASE WHEN d.parent IS NULL THEN l.cur END AS root,
       CAST(CASE WHEN d.parent IS NULL THEN l.depth END AS INTEGER) AS depth
FROM last l JOIN docs d ON d.u_id = l.cur
