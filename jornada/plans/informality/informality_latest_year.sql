-- uses: informality_fact_load
SELECT territorio_id, id_ciudad, ciudad, fecha, sexo, tasa_informalidad,
       CASE WHEN tasa_informalidad IS NOT NULL
            THEN rank() OVER (PARTITION BY territorio_id ORDER BY tasa_informalidad DESC NULLS LAST) END::INT AS puesto
FROM (FROM informality_fact_load QUALIFY year(fecha) = max(year(fecha)) OVER (PARTITION BY territorio_id))
JOIN cities USING (territorio_id, ciudad)
