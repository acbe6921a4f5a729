-- uses: csv_fields
SELECT territorio_id, linea,
       nullif(max(campo) FILTER (columna = 'nombre_de_la_ocupaci_n'), '') AS ocupacion,
       nullif(max(campo) FILTER (columna = 'nivel'), '') AS nivel,
       max(numero) FILTER (columna = 'n_mero_de_inscritos_2019') AS inscritos_2019,
       max(numero) FILTER (columna = 'n_mero_de_inscritos_2020') AS inscritos_2020
FROM (SELECT *, CASE WHEN regexp_full_match(campo, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN campo::DOUBLE END AS numero
      FROM csv_fields)
JOIN lake_files USING (archivo_id)
WHERE carpeta = 'sena' AND nombre = 'sena_inscritos.csv' AND linea > 0
GROUP BY ALL
