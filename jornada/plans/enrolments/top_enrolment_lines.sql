-- uses: enrolment_counts
SELECT territorio_id, (row_number() OVER (PARTITION BY territorio_id ORDER BY total DESC, fila_id))::INT AS puesto,
       fila_id, ocupacion, total
FROM (SELECT territorio_id, fila_id, ocupacion, coalesce(sum(valor), 0) AS total FROM enrolment_counts GROUP BY ALL)
QUALIFY puesto <= 5
