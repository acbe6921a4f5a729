-- uses: forecast_run_months
SELECT territorio_id, modelo, fecha, prediccion_id, td_predicha, td_lower, td_upper, mae, rmse
FROM forecast_run_months
QUALIFY fecha_generado = max(fecha_generado) OVER (PARTITION BY territorio_id, modelo)
