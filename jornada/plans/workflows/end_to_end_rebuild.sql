-- uses: lake_validation_report, bulletin_series_build, informality_fact_load
WITH territories AS (
    SELECT territorio_id,
           territorio_id NOT IN (SELECT territorio_id FROM lake_validation_report WHERE estado = 'ERROR') AS listo
    FROM (SELECT territorio_id FROM lake_files UNION SELECT territorio_id FROM bulletin_pages
          UNION SELECT territorio_id FROM sheet_cells UNION SELECT territorio_id FROM enrolments)
)
SELECT territorio_id, listo,
       listo::INT * coalesce(tasas, 0) AS hechos_tasas,
       listo::INT * coalesce(informalidad, 0) AS hechos_informalidad,
       listo::INT * coalesce(2 * lineas, 0) AS hechos_inscritos,
       if(hechos_tasas >= 30, 6, 0)::BIGINT AS predicciones,
       CASE WHEN predicciones > 0 THEN (ultima + INTERVAL 1 MONTH)::DATE END AS primera_prediccion
FROM territories
LEFT JOIN (SELECT territorio_id, count(*) AS tasas, max(fecha) AS ultima
           FROM bulletin_series_build WHERE year(fecha) BETWEEN 2010 AND 2026 GROUP BY ALL) USING (territorio_id)
LEFT JOIN (SELECT territorio_id, count(*) AS informalidad FROM informality_fact_load GROUP BY ALL) USING (territorio_id)
LEFT JOIN (SELECT territorio_id, count(*) AS lineas FROM enrolments GROUP BY ALL) USING (territorio_id)
