-- Largest distinct valid score whose recall is at least 0.9, with its counts.
WITH v AS (SELECT probability AS s, label FROM payments
           WHERE label IN (0, 1) AND probability IS NOT NULL AND NOT isnan(probability)),
d AS (SELECT s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM v GROUP BY s),
c AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp, sum(pos) OVER () AS p FROM d),
best AS (SELECT * FROM c WHERE p > 0 AND tp >= 0.9e0 * p ORDER BY s DESC LIMIT 1)
SELECT s AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(p - tp AS BIGINT) AS fn,
       tp / CAST(p AS DOUBLE) AS recall, tp / CAST(tp + fp AS DOUBLE) AS precision
FROM best
