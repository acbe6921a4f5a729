SELECT archivo_id, territorio_id, carpeta, nombre, octet_length(contenido) AS bytes,
       CASE WHEN bytes < 1024 THEN printf('%.1f B', bytes::DOUBLE)
            WHEN bytes < 1024 ** 2 THEN printf('%.1f KB', round_even(bytes / 1024 * 10, 0) / 10)
            WHEN bytes < 1024 ** 3 THEN printf('%.1f MB', round_even(bytes / 1024 ** 2 * 10, 0) / 10)
            ELSE printf('%.1f GB', round_even(bytes / 1024 ** 3 * 10, 0) / 10) END AS tamanio,
       strftime(modificado, '%Y-%m-%d %H:%M') AS modificado, md5(contenido) AS md5
FROM lake_files
WHERE list_contains(
    CASE WHEN carpeta = 'sena' THEN ['.csv']
         WHEN carpeta = 'dane_boletines' THEN ['.pdf']
         WHEN carpeta IN ('geih/2024', 'geih/2025') THEN ['.zip', '.csv', '.sav', '.dta']
         WHEN carpeta = 'filco' THEN ['.xlsx', '.xls', '.csv'] END,
    regexp_extract(lower(nombre), '\.[^.]*$'))
