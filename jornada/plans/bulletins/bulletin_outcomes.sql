-- Every PDF with its month, what gave its rates, and those rates as a list.
WITH pages AS (
    SELECT DISTINCT territorio_id, nombre, pagina, texto, filas_tabla FROM bulletin_pages WHERE nombre ILIKE '%.pdf'
), files AS (
    SELECT territorio_id, nombre, count(*)::INT AS paginas,
           regexp_extract(lower(nombre), '^bol-geih-([a-z]{3})(\d{4})(?:\.pdf.*)?\.pdf$', ['mes', 'anio']) AS partes,
           regexp_replace(lower(string_agg(texto, chr(10) ORDER BY pagina) FILTER (pagina BETWEEN 1 AND 5)),
                          '[\s\pZ]+', ' ', 'g') AS prosa
    FROM pages GROUP BY territorio_id, nombre
), from_prose AS (
    SELECT territorio_id, nombre, paginas,
           make_date(try_cast(partes.anio AS INT), list_position(
               ['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sep', 'oct', 'nov', 'dic'], partes.mes), 1)
               AS fecha,
           [try_cast(replace(cifra, ',', '.') AS DOUBLE) FOR cifra IN [
               regexp_extract(prosa, '(?:desocupaci[oó]n|desempleo) del total nacional fue (\d{1,2}[,.]\d)', 1),
               regexp_extract(prosa, 'tasa de ocupaci[oó]n (?:fue|en) (\d{1,2}[,.]\d)', 1),
               regexp_extract(prosa, 'participaci[oó]n se ubic[oó] en (\d{1,2}[,.]\d)', 1)
           ]] AS p
    FROM files
), table_rows AS (
    SELECT *, [replace(cifra, ',', '.')::DOUBLE FOR cifra IN regexp_extract_all(fila, '\d{1,2}[,.]\d')] AS cifras
    FROM (SELECT territorio_id, nombre, pagina, unnest(filas_tabla) AS fila,
                 generate_subscripts(filas_tabla, 1) AS orden
          FROM pages WHERE pagina BETWEEN 1 AND 5)
    WHERE regexp_matches(lower(fila), 'total[\s\pZ]*nacional')
), from_table AS (
    SELECT territorio_id, nombre,
           [[x FOR x IN cifras IF x BETWEEN 5 AND 25][1], [x FOR x IN cifras IF x BETWEEN 45 AND 70][1],
            [x FOR x IN cifras IF x BETWEEN 55 AND 80][1]] AS t
    FROM table_rows
    WHERE list_count(t) = 3
    QUALIFY row_number() OVER (PARTITION BY territorio_id, nombre ORDER BY pagina, orden) = 1
)
SELECT territorio_id, nombre, paginas,
       CASE WHEN fecha IS NULL THEN 'nombre_invalido'
            WHEN p[1] BETWEEN 5 AND 25 AND p[2] BETWEEN 45 AND 70 AND p[3] BETWEEN 55 AND 80 THEN 'texto'
            WHEN t IS NOT NULL THEN 'tabla'
            ELSE 'sin_datos' END AS resultado,
       fecha, CASE resultado WHEN 'texto' THEN p WHEN 'tabla' THEN t END AS tasas
FROM from_prose LEFT JOIN from_table USING (territorio_id, nombre)
