-- uses: csv_fields
WITH files AS (
    SELECT archivo_id, count(*) - 1 AS registros, count(*) - 1 - count(DISTINCT campos) FILTER (linea > 0) AS duplicados
    FROM (SELECT archivo_id, linea, list(campo ORDER BY posicion) AS campos FROM csv_fields GROUP BY ALL)
    GROUP BY ALL
)
SELECT archivo_id, posicion, columna, registros, registros - count(*) FILTER (linea > 0 AND campo <> '') AS nulos,
       duplicados, nulos > registros / 5 AS alerta
FROM csv_fields JOIN files USING (archivo_id)
WHERE columna IS NOT NULL
GROUP BY archivo_id, posicion, columna, registros, duplicados
