WITH runs AS (
    SELECT min(prediccion_id) AS corrida_id, count(*) AS filas, min(fecha) AS primera,
           min(td_predicha) >= 3 AND max(td_predicha) <= 25 AS rango_ok,
           bool_and(coalesce(td_lower <= td_predicha AND td_predicha <= td_upper, false)) AS banda_ok
    FROM stored_forecasts GROUP BY territorio_id, modelo, fecha_generado
)
SELECT corrida_id, territorio_id, modelo, filas, filas >= 6 AS horizonte_ok, rango_ok, banda_ok,
       primera > ultima AS futuro_ok, (mae <= 1.0) IS TRUE AS mae_ok, (rmse <= 1.5) IS TRUE AS rmse_ok,
       (mae <= rmse) IS TRUE AS orden_ok,
       horizonte_ok AND rango_ok AND banda_ok AND futuro_ok IS NOT FALSE AND mae_ok AND rmse_ok AND orden_ok AS ok
FROM runs
JOIN stored_forecasts ON prediccion_id = corrida_id
LEFT JOIN (SELECT territorio_id, max(fecha) AS ultima FROM monthly_rates GROUP BY ALL) USING (territorio_id)
