WITH months AS (
    SELECT territorio_id, unnest(generate_series(DATE '2022-01-01', DATE '2026-02-01', INTERVAL 1 MONTH))::DATE AS fecha
    FROM (SELECT DISTINCT territorio_id FROM lake_files)
), expected AS (
    SELECT *, 'bol-GEIH-'
              || ['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sep', 'oct', 'nov', 'dic'][month(fecha)]
              || year(fecha) || '.pdf' AS nombre
    FROM months
)
SELECT * FROM expected ANTI JOIN (FROM lake_files WHERE carpeta = 'dane_boletines') USING (territorio_id, nombre)
