-- uses: unemployment_series
SELECT territorio_id, fecha, tasa_desocupacion,
       lag(tasa_desocupacion, 1) OVER w AS lag1, lag(tasa_desocupacion, 2) OVER w AS lag2,
       lag(tasa_desocupacion, 3) OVER w AS lag3, lag(tasa_desocupacion, 12) OVER w AS lag12,
       round(avg(tasa_desocupacion) OVER (w ROWS 2 PRECEDING), 3) AS ma3,
       round(avg(tasa_desocupacion) OVER (w ROWS 5 PRECEDING), 3) AS ma6,
       round(tasa_desocupacion - lag12, 2) AS var_anual,
       [(m = month(fecha))::INT FOR m IN meses[2:]] AS mes_dummies
FROM (SELECT *, (SELECT list_sort(list(DISTINCT month(fecha))) FROM unemployment_series) AS meses
      FROM unemployment_series)
WINDOW w AS (PARTITION BY territorio_id ORDER BY fecha)
QUALIFY row_number() OVER w > 12
