-- uses: rate_values
WITH lines AS (
    SELECT territorio_id, count(*) AS registros, count(*) FILTER (fecha < anterior) AS desordenadas,
           count(*) - count(DISTINCT fecha) AS repetidas
    FROM (SELECT *, lag(fecha) OVER (PARTITION BY territorio_id ORDER BY fila_id) AS anterior FROM monthly_rates)
    GROUP BY ALL
), cells AS (
    SELECT territorio_id, count(*) - count(valor) AS nulos, count(valor) FILTER (NOT valido) AS fuera
    FROM rate_values GROUP BY ALL
)
SELECT *, fallos = 0 AS ok
FROM (
    SELECT territorio_id,
           unnest(['minimo_registros', 'sin_nulos', 'rangos', 'fechas_ordenadas', 'fechas_unicas']) AS regla, registros,
           unnest([greatest(12 - registros, 0), nulos, fuera, desordenadas, repetidas]) AS fallos
    FROM lines JOIN cells USING (territorio_id)
)
