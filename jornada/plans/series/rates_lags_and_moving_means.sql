-- uses: rate_values
-- The means add their values in date order and are rounded as the decimals that they print as.
SELECT territorio_id, fecha, indicador, valor,
       lag(valor, 1) OVER w AS lag1, lag(valor, 2) OVER w AS lag2,
       lag(valor, 3) OVER w AS lag3, lag(valor, 12) OVER w AS lag12,
       round(list_avg(list(valor) OVER (w ROWS 2 PRECEDING))::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS ma3,
       round(list_avg(list(valor) OVER (w ROWS 5 PRECEDING))::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS ma6
FROM rate_values
WHERE primera
WINDOW w AS (PARTITION BY territorio_id, indicador ORDER BY fecha)
