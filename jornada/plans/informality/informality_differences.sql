-- uses: city_rates, informality_squares
-- The pairwise comparison of cities without its p-values.
WITH means AS (SELECT territorio_id, ciudad, count(*) AS meses, avg(tasa_informalidad) AS media
               FROM city_rates GROUP BY ALL)
SELECT territorio_id, a.ciudad AS ciudad_a, b.ciudad AS ciudad_b, a.media AS media_a, b.media AS media_b,
       b.media - a.media AS diferencia,
       abs(diferencia) / sqrt(sc_dentro / (n - k) / 2 * (1 / a.meses + 1 / b.meses)) AS q
FROM informality_squares JOIN means a USING (territorio_id) JOIN means b USING (territorio_id)
WHERE f IS NOT NULL AND a.ciudad < b.ciudad
