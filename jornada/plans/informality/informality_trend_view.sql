-- uses: informality_fact_load
WITH years AS (
    SELECT territorio_id, ciudad, sexo, year(fecha)::INT AS anio, count(*) AS meses,
           avg(if(sexo = 'Total', tasa_informalidad, 100 * ocupados_informal / ocupados_total)) AS tasa_promedio
    FROM informality_fact_load WHERE ocupados_total IS DISTINCT FROM 0 GROUP BY ALL
)
SELECT * FROM years
LEFT JOIN (SELECT territorio_id, ciudad, sexo, anio + 1 AS anio, tasa_promedio AS tasa_anio_anterior FROM years)
    USING (territorio_id, ciudad, sexo, anio)
