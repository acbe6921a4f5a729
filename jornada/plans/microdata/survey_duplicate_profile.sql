SELECT carpeta, archivo, sum(copias)::BIGINT AS filas, count(*) AS distintas, filas - distintas AS duplicados,
       count(*) FILTER (copias > 1) AS filas_repetidas, max(copias) AS max_copias
FROM (SELECT *, count(*) AS copias FROM survey_persons GROUP BY ALL)
GROUP BY carpeta, archivo
