-- uses: lake_file_inventory, lake_csv_profile, csv_fields
WITH files AS (
    SELECT *, CASE carpeta WHEN 'sena' THEN 'SENA' WHEN 'dane_boletines' THEN 'DANE_boletines'
                           WHEN 'filco' THEN 'FILCO' ELSE 'GEIH' END AS fuente
    FROM lake_file_inventory
    LEFT JOIN (
        SELECT archivo_id, bool_or(alerta) OR NOT list_has_all(
                   list(lower(campo)),
                   ['nombre_de_la_ocupaci_n', 'n_mero_de_inscritos_2019', 'n_mero_de_inscritos_2020']
               ) AS dudoso
        FROM lake_csv_profile JOIN csv_fields USING (archivo_id, posicion) WHERE linea = 0 GROUP BY ALL
    ) USING (archivo_id)
    WHERE carpeta <> 'sena' OR nombre = 'sena_inscritos.csv'
), statuses AS (
    SELECT territorio_id, fuente,
           CASE fuente
               WHEN 'SENA' THEN CASE bool_or(dudoso) WHEN true THEN 'ADVERTENCIA' WHEN false THEN 'OK' ELSE 'ERROR' END
               WHEN 'DANE_boletines' THEN
                   CASE WHEN min(bytes) IS NULL THEN 'ERROR' WHEN min(bytes) < 50000 THEN 'ADVERTENCIA' ELSE 'OK' END
               WHEN 'GEIH' THEN ['PENDIENTE', 'PARCIAL', 'OK'][count(DISTINCT carpeta) + 1]
               ELSE CASE WHEN min(bytes) IS NULL THEN 'PENDIENTE' WHEN min(bytes) = 0 THEN 'ADVERTENCIA' ELSE 'OK' END
           END AS estado,
           count(archivo_id) AS archivos, coalesce(sum(bytes), 0)::BIGINT AS bytes
    FROM (SELECT DISTINCT territorio_id, unnest(['SENA', 'DANE_boletines', 'GEIH', 'FILCO']) AS fuente FROM lake_files)
    LEFT JOIN files USING (territorio_id, fuente)
    GROUP BY territorio_id, fuente
)
SELECT *, bool_and(estado <> 'ERROR') OVER (PARTITION BY territorio_id) AS listo_para_f3 FROM statuses
