-- uses: city_rates
-- The analysis of variance between cities without its p-value.
SELECT territorio_id, count(DISTINCT ciudad)::INT AS k, count(*) AS n,
       sum((media - general) ** 2) / 1e4 AS sc_entre, sum((centesimas - media) ** 2) / 1e4 AS sc_dentro,
       CASE WHEN k > 1 AND sc_dentro > 0 THEN sc_entre / (k - 1) / (sc_dentro / (n - k)) END AS f,
       first(ciudad ORDER BY media DESC, ciudad) AS ciudad_alta, first(ciudad ORDER BY media, ciudad) AS ciudad_baja,
       (max(media) - min(media)) / 100 AS brecha
FROM (SELECT *, avg(centesimas) OVER (PARTITION BY territorio_id, ciudad) AS media,
             avg(centesimas) OVER (PARTITION BY territorio_id) AS general
      FROM city_rates)
GROUP BY territorio_id
