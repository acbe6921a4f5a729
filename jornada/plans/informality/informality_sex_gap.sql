-- uses: informality_fact_load
SELECT territorio_id, fecha,
       100 * h.ocupados_informal / nullif(h.ocupados_total, 0) AS tasa_hombres,
       100 * m.ocupados_informal / nullif(m.ocupados_total, 0) AS tasa_mujeres,
       100 * (h.ocupados_informal + m.ocupados_informal) / nullif(h.ocupados_total + m.ocupados_total, 0) AS tasa_ambos,
       round(tasa_hombres - tasa_mujeres, 4) AS brecha
FROM (FROM informality_fact_load WHERE sexo = 'Hombres') h
FULL JOIN (FROM informality_fact_load WHERE sexo = 'Mujeres') m USING (territorio_id, fecha)
