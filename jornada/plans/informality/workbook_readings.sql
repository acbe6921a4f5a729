-- uses: trimmed_cells, sheet_header_periods
-- Every rate and every pair of worker counts of every workbook, with its place in the sheet.
WITH figures AS (
    SELECT libro_id, sheet, row_idx, col_idx, fecha, numero
    FROM trimmed_cells JOIN sheet_header_periods USING (libro_id, sheet, col_idx)
    WHERE numero IS NOT NULL AND year(fecha) BETWEEN 2010 AND 2026
), labels AS (
    SELECT territorio_id, libro_id, sheet, row_idx, texto FROM trimmed_cells WHERE col_idx = 0
)
SELECT territorio_id, fecha, texto AS ciudad, 'Total' AS sexo, round(numero, 2)::DOUBLE AS tasa_informalidad,
       NULL::DOUBLE AS ocupados_total, NULL::DOUBLE AS ocupados_formal, NULL::DOUBLE AS ocupados_informal,
       libro_id, row_idx, col_idx
FROM labels JOIN figures USING (libro_id, sheet, row_idx)
WHERE sheet = 'Prop informalidad' AND row_idx >= 12 AND texto NOT IN ('', 'nan')
UNION ALL
SELECT territorio_id, f.fecha, 'Total nacional', texto, NULL, round(f.numero, 1) + round(i.numero, 1),
       round(f.numero, 1), round(i.numero, 1), l.libro_id, l.row_idx, f.col_idx
FROM labels l
JOIN figures f ON f.libro_id = l.libro_id AND f.sheet = l.sheet AND f.row_idx = l.row_idx + 1
JOIN figures i ON i.libro_id = l.libro_id AND i.sheet = l.sheet AND i.row_idx = l.row_idx + 2 AND i.col_idx = f.col_idx
WHERE l.sheet = 'Sexo' AND l.row_idx >= 13 AND texto IN ('Hombres', 'Mujeres')
  AND round(f.numero, 1) <> 0 AND round(i.numero, 1) <> 0
