-- The true counts that the coverage sketches estimate.
SELECT carpeta, id_departamento, count(*) AS filas, count(DISTINCT persona_id) AS personas,
       count(DISTINCT directorio) AS hogares
FROM survey_persons LEFT JOIN departments ON codigo_dane = if(length(dpto) = 1, '0', '') || dpto
GROUP BY ALL
