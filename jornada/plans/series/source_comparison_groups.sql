-- uses: comparison_values
SELECT territorio_id, grupo, count(*) AS n, avg(tasa) AS media, stddev_pop(tasa) AS desviacion,
       min(tasa) AS minimo, max(tasa) AS maximo
FROM comparison_values
GROUP BY ALL
