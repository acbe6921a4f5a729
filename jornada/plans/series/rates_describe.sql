-- uses: rate_values
SELECT territorio_id, indicador, count(*) AS n, avg(valor) AS media, stddev_samp(valor) AS desviacion,
       min(valor) AS minimo, quantile_cont(valor, 0.25) AS p25, quantile_cont(valor, 0.5) AS mediana,
       quantile_cont(valor, 0.75) AS p75, max(valor) AS maximo, arg_max(valor, fecha) AS ultimo
FROM rate_values
WHERE primera AND valido
GROUP BY ALL
