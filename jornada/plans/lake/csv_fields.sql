-- Every field of every readable CSV file, with its column's name. Line 0 is the header.
WITH texts AS (
    SELECT archivo_id, rtrim(ltrim(try(decode(contenido)), chr(65279)), chr(13) || chr(10)) || chr(10) AS texto
    FROM lake_files WHERE nombre ILIKE '%.csv'
), tokens AS (
    SELECT archivo_id, unnest(partes) AS parte, generate_subscripts(partes, 1) AS orden
    FROM (SELECT archivo_id, regexp_extract_all(texto, '(?:"(?:[^"]|"")*"|[^,\r\n]*)(?:,|[\r\n]+)') AS partes
          FROM texts WHERE texto <> chr(10))
), lines AS (
    SELECT archivo_id, orden, regexp_replace(parte, '(,|[\r\n]+)$', '') AS crudo,
           count(*) FILTER (parte NOT LIKE '%,')
               OVER (PARTITION BY archivo_id ORDER BY orden ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS linea
    FROM tokens
), fields AS (
    SELECT archivo_id, linea::INT AS linea,
           (row_number() OVER (PARTITION BY archivo_id, linea ORDER BY orden))::INT AS posicion,
           if(crudo LIKE '"%', replace(crudo[2:-2], '""', '"'), crudo) AS campo
    FROM lines
)
SELECT f.*, replace(lower(trim(h.campo)), ' ', '_') AS columna
FROM fields f LEFT JOIN fields h ON h.linea = 0 AND h.archivo_id = f.archivo_id AND h.posicion = f.posicion
