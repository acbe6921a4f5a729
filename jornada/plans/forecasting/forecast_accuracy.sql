-- uses: forecast_run_months, unemployment_series
SELECT corrida_id, territorio_id, modelo, count(*) AS n,
       round(avg(abs(fallo))::DECIMAL(18, 10), 4)::DOUBLE AS mae,
       round(sqrt(avg(fallo * fallo))::DECIMAL(18, 10), 4)::DOUBLE AS rmse,
       mae <= 1.0 AS mae_ok, rmse <= 1.5 AS rmse_ok, count(*) FILTER (acierto) AS en_banda
FROM (
    SELECT corrida_id, territorio_id, modelo, td_predicha - tasa_desocupacion AS fallo,
           td_lower <= tasa_desocupacion AND tasa_desocupacion <= td_upper AS acierto
    FROM forecast_run_months JOIN unemployment_series USING (territorio_id, fecha)
)
GROUP BY corrida_id, territorio_id, modelo
