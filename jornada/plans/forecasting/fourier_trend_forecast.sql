-- uses: unemployment_series
-- With one effect per calendar month, the slope is that of the values centred within their month.
WITH centred AS (
    SELECT territorio_id, fecha, year(fecha) * 12 + month(fecha) AS t, ln(tasa_desocupacion) AS y,
           avg(t) OVER w AS t_medio, avg(y) OVER w AS y_medio
    FROM unemployment_series
    WINDOW w AS (PARTITION BY territorio_id, month(fecha))
), future AS (
    SELECT territorio_id, count(*)::INT AS n, regr_slope(y - y_medio, t - t_medio) AS pendiente,
           (max(fecha) + to_months(unnest([1, 2, 3, 4, 5, 6])))::DATE AS destino
    FROM centred GROUP BY territorio_id HAVING n >= 24 AND count(DISTINCT month(fecha)) = 12
)
SELECT f.territorio_id, destino AS fecha,
       exp(avg(y + pendiente * (year(destino) * 12 + month(destino) - t))) AS td_predicha, n
FROM future f JOIN centred c ON c.territorio_id = f.territorio_id AND month(c.fecha) = month(destino)
GROUP BY f.territorio_id, destino, n
