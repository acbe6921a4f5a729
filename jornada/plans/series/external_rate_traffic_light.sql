-- uses: unemployment_series
SELECT e.territorio_id, anio, tasa,
       CASE WHEN tasa <= 10 THEN 'verde' WHEN tasa <= 12 THEN 'amarillo' WHEN tasa > 12 THEN 'rojo' END AS semaforo,
       count(tasa_desocupacion) AS meses, avg(tasa_desocupacion) AS td_promedio
FROM (SELECT DISTINCT territorio_id, anio, if(isnan(tasa), NULL, tasa) AS tasa FROM external_rates) e
LEFT JOIN unemployment_series s ON s.territorio_id = e.territorio_id AND year(fecha) = anio
GROUP BY ALL
