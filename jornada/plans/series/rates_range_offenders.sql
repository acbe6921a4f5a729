-- uses: rate_values
SELECT fila_id, territorio_id, fecha, indicador, valor,
       CASE WHEN valor < bajo THEN 'bajo' ELSE 'alto' END AS lado,
       (CASE WHEN valor < bajo THEN bajo ELSE alto END)::DOUBLE AS limite
FROM rate_values
WHERE valor < bajo OR valor > alto
