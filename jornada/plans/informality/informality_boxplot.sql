-- uses: city_rates
-- In hundredths, quartiles and fences are exact.
WITH boxes AS (
    SELECT territorio_id, ciudad, count(*) AS n, quantile_cont(centesimas, 0.25) AS a,
           quantile_cont(centesimas, 0.5) AS m, quantile_cont(centesimas, 0.75) AS b, list(centesimas) AS valores
    FROM city_rates GROUP BY ALL
)
SELECT territorio_id, ciudad, n, a / 100 AS q1, m / 100 AS mediana, b / 100 AS q3,
       least(list_min(dentro), a) / 100 AS bigote_inf, greatest(list_max(dentro), b) / 100 AS bigote_sup,
       n - len(dentro) AS atipicos
FROM (SELECT *, [v FOR v IN valores IF v BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)] AS dentro FROM boxes)
