-- Four rows, TP FP TN FN, counts at 0.5.
WITH p AS (SELECT *, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS pred FROM payments),
c AS (SELECT CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS k FROM p),
kinds AS (SELECT * FROM (VALUES (1, 'TP'), (2, 'FP'), (3, 'TN'), (4, 'FN')) AS t(position, classification_type))
SELECT CAST(kinds.position AS BIGINT) AS position, kinds.classification_type,
       CAST((SELECT count(*) FROM c WHERE c.k = kinds.classification_type) AS BIGINT) AS n
FROM kinds
