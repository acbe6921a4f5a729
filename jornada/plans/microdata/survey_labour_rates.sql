-- uses: labelled_persons
SELECT make_date(anio, mes, 1) AS fecha, id_departamento,
       coalesce(p.sexo, 'Total') AS sexo, coalesce(p.zona, 'Total') AS zona,
       count(*) AS personas, sum(fex) AS poblacion,
       100 * sum(if(condicion = 2, fex, 0)) / sum(fex) FILTER (condicion < 3) AS tasa_desocupacion,
       100 * sum(if(condicion = 1, fex, 0)) / sum(fex) AS tasa_ocupacion,
       100 * sum(if(condicion < 3, fex, 0)) / sum(fex) AS tasa_global_participacion
FROM labelled_persons p
WHERE ponderable AND condicion IN (1, 2, 3)
GROUP BY anio, mes, id_departamento, CUBE (p.sexo, p.zona)
