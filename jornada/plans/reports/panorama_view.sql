-- uses: first_rate_lines, informality_fact_load
WITH rates AS (
    SELECT territorio_id, year(fecha)::INT AS anio, count(*) AS meses,
           arg_max(tasa_desocupacion, fecha) FILTER (tasa_desocupacion BETWEEN 5 AND 25) AS tasa_desocupacion,
           arg_max(tasa_ocupacion, fecha) FILTER (tasa_ocupacion BETWEEN 45 AND 70) AS tasa_ocupacion,
           arg_max(tasa_global_participacion, fecha) FILTER (tasa_global_participacion BETWEEN 55 AND 80)
               AS tasa_global_participacion
    FROM first_rate_lines GROUP BY ALL
), informality AS (
    SELECT territorio_id, year(fecha)::INT AS anio, arg_max(tasa_informalidad, fecha) AS tasa_informalidad
    FROM informality_fact_load WHERE ciudad = 'Total nacional' AND sexo = 'Total' GROUP BY ALL
)
SELECT * REPLACE (coalesce(meses, 0) AS meses) FROM rates FULL JOIN informality USING (territorio_id, anio)
