-- uses: rate_values
-- Values are binned as whole millionths, which is exact.
WITH scaled AS (
    SELECT territorio_id, indicador, valor, round(valor * 1e6)::BIGINT AS v FROM rate_values WHERE primera AND valido
), spans AS (
    SELECT territorio_id, indicador, avg(valor) AS media, list(v) AS vs,
           min(v) - if(min(v) = max(v), 500000, 0) AS lo, max(v) + if(min(v) = max(v), 500000, 0) AS hi
    FROM scaled GROUP BY ALL
)
SELECT territorio_id, indicador, bin::INT AS bin,
       (lo + (hi - lo) * bin / 10) / 1e6 AS desde, (lo + (hi - lo) * (bin + 1) / 10) / 1e6 AS hasta,
       len([v FOR v IN vs IF least((v - lo) * 10 // (hi - lo), 9) = bin]) AS n, media
FROM (SELECT *, unnest(range(10)) AS bin FROM spans)
