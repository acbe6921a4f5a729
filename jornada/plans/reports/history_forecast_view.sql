-- uses: first_rate_lines, forecast_run_months
SELECT territorio_id, fecha, 'prediccion' AS tipo, td_predicha::DOUBLE AS valor,
       td_lower::DOUBLE AS td_lower, td_upper::DOUBLE AS td_upper, modelo
FROM forecast_run_months
QUALIFY rank() OVER (PARTITION BY territorio_id ORDER BY fecha_generado DESC, modelo) = 1
UNION ALL
SELECT territorio_id, fecha, 'historico', tasa_desocupacion, NULL, NULL, NULL
FROM first_rate_lines
WHERE tasa_desocupacion IS NOT NULL
