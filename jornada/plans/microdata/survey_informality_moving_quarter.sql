-- uses: labelled_persons
SELECT id_departamento, centro::DATE AS fecha, count(*) AS personas, count(DISTINCT mes)::INT AS meses,
       100 * sum(if(cotiza = 2, fex, 0)) / sum(fex) AS tasa_informalidad
FROM labelled_persons
JOIN generate_series(DATE '2024-02-01', DATE '2025-11-01', INTERVAL 1 MONTH) quarters(centro)
  ON abs(anio * 12 + mes - (year(centro) * 12 + month(centro))) <= 1
WHERE ponderable AND condicion = 1 AND cotiza IN (1, 2) AND id_departamento IS NOT NULL
GROUP BY ALL
