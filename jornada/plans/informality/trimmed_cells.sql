-- The cells of the two data sheets, trimmed, with the value of those that are plain decimals.
SELECT libro_id, territorio_id, sheet, row_idx, col_idx,
       regexp_replace(valor, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS texto,
       CASE WHEN regexp_full_match(texto, '[+-]?(\d+\.?\d*|\.\d+)') THEN texto::DECIMAL(38, 20) END AS numero
FROM sheet_cells
WHERE sheet IN ('Prop informalidad', 'Sexo')
