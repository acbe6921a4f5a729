-- uses: trimmed_cells
WITH dated AS (
    SELECT libro_id, sheet, l.col_idx, l.texto AS etiqueta, trunc(y.numero)::INT AS anio_cabecera,
           (make_date(
               coalesce(2000 + try_cast(regexp_extract(etiqueta, '\b\d{2}\b') AS INT), anio_cabecera),
               list_position(['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sep', 'oct', 'nov', 'dic'],
                             lower(etiqueta[1:3])),
               1) + INTERVAL 1 MONTH)::DATE AS fecha
    FROM (FROM trimmed_cells WHERE row_idx = 11 AND col_idx >= 1 AND texto <> '') l
    ASOF LEFT JOIN (FROM trimmed_cells WHERE row_idx = 10 AND col_idx >= 1 AND numero IS NOT NULL) y
        USING (libro_id, sheet, col_idx)
)
SELECT *, fecha IS NOT NULL AND col_idx > min(col_idx) OVER (PARTITION BY libro_id, sheet, fecha) AS repetida
FROM dated
