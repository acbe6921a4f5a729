-- uses: csv_fields
WITH records AS (
    SELECT archivo_id, linea, territorio_id, right(carpeta, 4)::INT AS anio, map(list(columna), list(campo)) AS r
    FROM csv_fields JOIN lake_files USING (archivo_id)
    WHERE carpeta IN ('geih/2024', 'geih/2025') AND linea > 0 AND columna IS NOT NULL
    GROUP BY ALL
)
SELECT archivo_id, linea, territorio_id, anio, try_cast(coalesce(r['mes'], '1') AS DOUBLE)::INT AS mes, id_departamento,
       CASE WHEN r['p6020'] IS NOT NULL THEN
           CASE try_cast(r['p6020'] AS DOUBLE) WHEN 1 THEN 'Hombre' WHEN 2 THEN 'Mujer' ELSE 'Sin dato' END END AS sexo,
       CASE WHEN try_cast(r['p6040'] AS DOUBLE) BETWEEN 15 AND 28 THEN '15-28'
            WHEN try_cast(r['p6040'] AS DOUBLE) BETWEEN 29 AND 45 THEN '29-45'
            WHEN try_cast(r['p6040'] AS DOUBLE) >= 46 THEN '46-65+' END AS grupo_edad,
       CASE WHEN r['clase'] IS NOT NULL THEN
           CASE try_cast(r['clase'] AS DOUBLE) WHEN 1 THEN 'Cabecera' WHEN 2 THEN 'Resto' ELSE 'Sin dato' END
       END AS zona,
       try_cast(r['inglabo'] AS DOUBLE) AS ingreso_laboral
FROM records
LEFT JOIN departments ON codigo_dane = if(length(r['dpto']) = 1, '0', '') || r['dpto']
WHERE try_cast(coalesce(r['mes'], '1') AS DOUBLE) IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)
