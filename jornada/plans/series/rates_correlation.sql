-- uses: rate_values
WITH months AS (
    SELECT territorio_id, a.indicador AS indicador_a, b.indicador AS indicador_b,
           CASE WHEN a.valido AND b.valido THEN a.valor END AS x,
           CASE WHEN a.valido AND b.valido THEN b.valor END AS y
    FROM rate_values a JOIN rate_values b USING (territorio_id, fila_id)
    WHERE a.primera
)
SELECT territorio_id, indicador_a, indicador_b, count(x) AS n,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN round(corr(x, y), 6) END AS r
FROM months
GROUP BY ALL
