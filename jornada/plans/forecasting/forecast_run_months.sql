-- The first row of each run and month.
SELECT *, min(prediccion_id) OVER (PARTITION BY territorio_id, modelo, fecha_generado) AS corrida_id
FROM stored_forecasts
QUALIFY prediccion_id = min(prediccion_id) OVER (PARTITION BY territorio_id, modelo, fecha_generado, fecha)
