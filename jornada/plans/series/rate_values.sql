-- One row per line and rate, with the rate's range and whether the line is its month's first.
SELECT fila_id, territorio_id, fecha, indicador, if(isnan(valor), NULL, valor) AS valor, bajo, alto,
       coalesce(valor BETWEEN bajo AND alto AND NOT isnan(valor), false) AS valido,
       fila_id = min(fila_id) OVER (PARTITION BY territorio_id, fecha) AS primera
FROM (
    SELECT *, 'tasa_desocupacion' AS indicador, tasa_desocupacion AS valor, 5 AS bajo, 25 AS alto FROM monthly_rates
    UNION ALL SELECT *, 'tasa_ocupacion', tasa_ocupacion, 45, 70 FROM monthly_rates
    UNION ALL SELECT *, 'tasa_global_participacion', tasa_global_participacion, 55, 80 FROM monthly_rates
)
