-- Each month's first plausible unemployment rate.
SELECT territorio_id, fecha, tasa_desocupacion
FROM monthly_rates
WHERE tasa_desocupacion BETWEEN 5 AND 25 AND NOT isnan(tasa_desocupacion)
QUALIFY row_number() OVER (PARTITION BY territorio_id, fecha ORDER BY fila_id) = 1
