-- uses: enrolment_clean
SELECT territorio_id,
       (row_number() OVER (PARTITION BY territorio_id ORDER BY inscritos_2019 + inscritos_2020 DESC, fila_id))::INT
           AS puesto,
       ocupacion, left(ocupacion, 30) AS etiqueta, inscritos_2019, inscritos_2020,
       inscritos_2019 + inscritos_2020 AS total, inscritos_2020 - inscritos_2019 AS diferencia
FROM enrolment_clean
QUALIFY puesto <= 15
