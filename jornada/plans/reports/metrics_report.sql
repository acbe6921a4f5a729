-- uses: first_rate_lines
WITH latest AS (
    SELECT territorio_id, strftime(min(fecha) OVER w, '%b %Y') || ' – ' || strftime(fecha, '%b %Y') AS periodo,
           count(*) OVER w AS observaciones, tasa_desocupacion, tasa_ocupacion, tasa_global_participacion AS tgp
    FROM first_rate_lines
    WINDOW w AS (PARTITION BY territorio_id)
    QUALIFY fecha = max(fecha) OVER w
), models AS (
    SELECT territorio_id, modelo, mae AS mae_pp, rmse AS rmse_pp FROM stored_forecasts
    QUALIFY row_number() OVER (PARTITION BY territorio_id ORDER BY fecha_generado DESC, prediccion_id) = 1
)
SELECT *, 6 AS horizonte_meses FROM latest LEFT JOIN models USING (territorio_id)
