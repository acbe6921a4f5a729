-- uses: first_rate_lines
SELECT territorio_id, month(fecha)::INT AS mes,
       ['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic'][month(fecha)] AS etiqueta,
       count(*) AS n, avg(tasa_desocupacion) AS td_promedio
FROM first_rate_lines
WHERE tasa_desocupacion BETWEEN 5 AND 25
GROUP BY ALL
