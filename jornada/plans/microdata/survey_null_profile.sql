SELECT carpeta, archivo, columna, count(*) AS filas,
       count(*) FILTER (valor IS NULL OR valor = '' OR (valor IN ('nan', '-nan') AND columna <> 'dpto')) AS nulos,
       100 * nulos / filas AS pct_nulos, nulos > filas / 5 AS alerta
FROM (SELECT COLUMNS(*)::VARCHAR FROM survey_persons)
UNPIVOT INCLUDE NULLS (
    valor FOR columna IN (mes, dpto, clase, p6020, p6040, p6210, rama2d, p6430, inglabo, condicion, cotiza, fex)
)
GROUP BY carpeta, archivo, columna
