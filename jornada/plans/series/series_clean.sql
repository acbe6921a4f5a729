-- uses: rate_values
WITH placed AS (
    SELECT *, CASE WHEN valido THEN valor END AS y,
           row_number() OVER (PARTITION BY territorio_id, indicador ORDER BY fecha, fila_id) AS x,
           bool_or(valor IS NOT NULL AND NOT valido) OVER (PARTITION BY territorio_id, indicador) AS reparar
    FROM rate_values
), surrounded AS (
    SELECT *,
           last_value(y IGNORE NULLS) OVER behind AS y0, max(x) FILTER (valido) OVER behind AS x0,
           first_value(y IGNORE NULLS) OVER ahead AS y1, min(x) FILTER (valido) OVER ahead AS x1
    FROM placed
    WINDOW behind AS (PARTITION BY territorio_id, indicador ORDER BY x ROWS UNBOUNDED PRECEDING),
           ahead AS (PARTITION BY territorio_id, indicador ORDER BY x ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), filled AS (
    SELECT territorio_id, fecha, indicador,
           CASE WHEN valido THEN y WHEN reparar THEN coalesce(y0 + (y1 - y0) / (x1 - x0) * (x - x0), y0) END AS v
    FROM surrounded WHERE primera
), months AS (
    SELECT territorio_id, fecha, year(fecha)::INT AS anio, month(fecha)::INT AS mes, quarter(fecha)::INT AS trimestre,
           max(v) FILTER (indicador = 'tasa_desocupacion') AS tasa_desocupacion,
           max(v) FILTER (indicador = 'tasa_ocupacion') AS tasa_ocupacion,
           max(v) FILTER (indicador = 'tasa_global_participacion') AS tasa_global_participacion
    FROM filled GROUP BY territorio_id, fecha
)
-- The change is rounded as the decimal that it prints as.
SELECT *, round((tasa_desocupacion - lag(tasa_desocupacion, 12) OVER (PARTITION BY territorio_id ORDER BY fecha))
                ::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE AS variacion_anual_td
FROM months
