-- uses: informality_fact_load
SELECT territorio_id, ciudad, fecha, tasa_informalidad, round(tasa_informalidad * 100) AS centesimas
FROM informality_fact_load
WHERE sexo = 'Total' AND ciudad <> 'Total nacional'
