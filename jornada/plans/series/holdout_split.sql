-- uses: unemployment_series
SELECT *,
       (row_number() OVER (PARTITION BY territorio_id ORDER BY fecha))::INT AS posicion,
       (count(*) OVER (PARTITION BY territorio_id))::INT AS n,
       CASE WHEN posicion * 5 <= n * 4 THEN 'train' ELSE 'test' END AS conjunto_80,
       CASE WHEN n - posicion < greatest(6, n // 5) THEN 'test' ELSE 'train' END AS conjunto_min6
FROM unemployment_series
