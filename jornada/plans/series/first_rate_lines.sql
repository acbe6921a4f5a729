-- Each month's first line, with NaN as null.
SELECT territorio_id, fecha,
       if(isnan(tasa_desocupacion), NULL, tasa_desocupacion) AS tasa_desocupacion,
       if(isnan(tasa_ocupacion), NULL, tasa_ocupacion) AS tasa_ocupacion,
       if(isnan(tasa_global_participacion), NULL, tasa_global_participacion) AS tasa_global_participacion
FROM monthly_rates
QUALIFY row_number() OVER (PARTITION BY territorio_id, fecha ORDER BY fila_id) = 1
