WITH named AS (
    SELECT *,
           left(regexp_replace(regexp_replace(texto, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '[^\pL\pN._-]', '_', 'g'), 80)
               AS base,
           base || if(regexp_matches(lower(base), '\.(zip|csv|sav|dta)$'), '', '.zip') AS nombre_archivo
    FROM catalog_links
    WHERE regexp_matches(lower(texto), 'caracteristicas|ocupados|desocupados|inactivos|fuerza de trabajo|vivienda')
)
SELECT enlace_id, territorio_id, anio, url, nombre_archivo,
       CASE WHEN EXISTS (FROM lake_files f
                         WHERE f.territorio_id = n.territorio_id AND carpeta = 'geih/' || anio
                           AND nombre = nombre_archivo) THEN 'existe'
            WHEN enlace_id > min(enlace_id) OVER (PARTITION BY territorio_id, anio, nombre_archivo) THEN 'repetido'
            ELSE 'descargar' END AS accion
FROM named n
