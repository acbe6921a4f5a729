-- uses: comparison_values
-- The analysis-of-variance table without its p-value.
WITH sums AS (
    SELECT territorio_id, count(DISTINCT grupo) AS k, count(*) AS n,
           sum((media - general) ** 2) AS entre, sum((tasa - media) ** 2) AS dentro
    FROM (SELECT *, avg(tasa) OVER (PARTITION BY territorio_id, grupo) AS media,
                 avg(tasa) OVER (PARTITION BY territorio_id) AS general
          FROM comparison_values)
    GROUP BY ALL HAVING k > 1 AND dentro > 1e-12
)
SELECT territorio_id, 'entre' AS fuente, entre AS sc, k - 1 AS gl, entre / (k - 1) AS mc,
       entre / (k - 1) / (dentro / (n - k)) AS f
FROM sums
UNION ALL SELECT territorio_id, 'dentro', dentro, n - k, dentro / (n - k), NULL FROM sums
UNION ALL SELECT territorio_id, 'total', entre + dentro, n - 1, NULL, NULL FROM sums
