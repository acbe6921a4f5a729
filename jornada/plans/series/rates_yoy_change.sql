-- uses: rate_values
SELECT a.territorio_id, a.fecha, a.indicador, a.valor,
       round(a.valor - lag(a.valor, 12) OVER (PARTITION BY a.territorio_id, a.indicador ORDER BY a.fecha), 2)
           AS var_filas,
       round(a.valor - b.valor, 2) AS var_calendario
FROM rate_values a
LEFT JOIN rate_values b
  ON b.primera AND b.territorio_id = a.territorio_id AND b.indicador = a.indicador
 AND b.fecha = (a.fecha - INTERVAL 1 YEAR)::DATE
WHERE a.primera
