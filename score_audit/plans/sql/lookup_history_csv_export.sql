-- Rows written per qualifying request that has rows.
WITH req AS (
  SELECT request_id, user_id AS req_user,
         CASE WHEN threshold IS NULL OR isnan(threshold) THEN 0.5e0 ELSE threshold END AS t,
         CASE WHEN outcome IS NULL OR upper(trim(outcome)) = 'ALL' THEN 'all'
              WHEN list_bool_and(list_transform(string_split(upper(trim(outcome)), ','), lambda x: trim(x) IN ('TP', 'FP', 'TN', 'FN'))) THEN 'list'
              ELSE 'invalid' END AS mode,
         list_transform(string_split(upper(trim(outcome)), ','), lambda x: trim(x)) AS kinds
  FROM user_lookups),
rows AS (
  SELECT req.*, p.*,
         CASE WHEN p.probability IS NULL OR isnan(p.probability) THEN NULL WHEN p.probability >= req.t THEN 1 ELSE 0 END AS pred
  FROM req JOIN payments p ON p.user_id = req.req_user),
tagged AS (SELECT *, CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS k FROM rows),
per_req AS (
  SELECT request_id, count(*) AS n_rows, bool_or(list_contains(kinds, k)) AS listed,
         min(use_dt) AS first_ts, max(use_dt) AS last_ts, min(price) AS min_price, max(price) AS max_price
  FROM tagged GROUP BY request_id),
resolved AS (
  SELECT req.request_id, req.req_user, req.t, coalesce(per_req.n_rows, 0) AS n_rows,
         coalesce(per_req.n_rows, 0) > 0 AS known,
         CASE WHEN req.mode = 'all' THEN coalesce(per_req.n_rows, 0) > 0
              WHEN req.mode = 'list' THEN coalesce(per_req.listed, false)
              ELSE false END AS qualifies,
         per_req.first_ts, per_req.last_ts, per_req.min_price, per_req.max_price
  FROM req LEFT JOIN per_req ON per_req.request_id = req.request_id)
SELECT t.request_id, count(*) AS n_rows
FROM tagged t JOIN resolved r ON r.request_id = t.request_id
WHERE r.qualifies GROUP BY t.request_id
