-- Every combination of conditions is counted, then compared with itself less each condition.
WITH p AS (
  SELECT CASE label WHEN 1 THEN 'FN' ELSE 'FP' END AS kind, CASE label WHEN 1 THEN probability < 0.5 ELSE probability >= 0.5 END AS error,
         lower(trim(pay_method, ' ' || chr(9))) AS method, shop_id, CASE WHEN isnan(price) THEN NULL ELSE floor(price / 100) * 100 END AS price_band,
         CAST(isodow(use_dt) AS INTEGER) AS weekday, CAST(hour(use_dt) AS INTEGER) AS hour
  FROM payments WHERE label IN (0, 1) AND NOT isnan(probability)
),
s AS (
  SELECT kind, method, shop_id, price_band, weekday, hour, count(*) AS n, count(*) FILTER (error) AS errors, errors / n AS error_rate
  FROM p GROUP BY kind, CUBE (method, shop_id, price_band, weekday, hour)
  HAVING (grouping(method) = 1 OR method IS NOT NULL) AND (grouping(shop_id) = 1 OR shop_id IS NOT NULL)
     AND (grouping(price_band) = 1 OR price_band IS NOT NULL) AND (grouping(weekday) = 1 OR weekday IS NOT NULL) AND (grouping(hour) = 1 OR hour IS NOT NULL)
),
t AS (SELECT kind, count(*) AS rows, count(*) FILTER (error) / count(*) AS r FROM p GROUP BY kind),
f AS (SELECT s.*, r FROM s JOIN t USING (kind) WHERE n >= 20 AND n >= rows / 100),
w AS (
  SELECT kind, unnest([1, 2, 3, 4, 5]) AS freed, method, shop_id, price_band, weekday, hour, n, errors, error_rate
  FROM f WHERE errors - n * r > 2 * sqrt(n * r * (1 - r))
)
SELECT w.kind, w.method, w.shop_id, w.price_band, w.weekday, w.hour, w.n, w.errors, w.error_rate
FROM w JOIN f ON f.kind = w.kind
 AND f.method IS NOT DISTINCT FROM CASE WHEN freed <> 1 THEN w.method END AND f.shop_id IS NOT DISTINCT FROM CASE WHEN freed <> 2 THEN w.shop_id END
 AND f.price_band IS NOT DISTINCT FROM CASE WHEN freed <> 3 THEN w.price_band END AND f.weekday IS NOT DISTINCT FROM CASE WHEN freed <> 4 THEN w.weekday END
 AND f.hour IS NOT DISTINCT FROM CASE WHEN freed <> 5 THEN w.hour END
WHERE CASE freed WHEN 1 THEN w.method IS NOT NULL WHEN 2 THEN w.shop_id IS NOT NULL WHEN 3 THEN w.price_band IS NOT NULL WHEN 4 THEN w.weekday IS NOT NULL ELSE w.hour IS NOT NULL END
GROUP BY ALL HAVING w.error_rate > max(f.error_rate)
