-- uses: enrolment_counts
WITH lines AS (
    SELECT fila_id, territorio_id, nivel,
           regexp_extract_all(regexp_replace(ocupacion, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '\pL+|\PL+') AS tramos,
           coalesce(trunc(max(valor) FILTER (anio = 2019)), 0)::BIGINT AS inscritos_2019,
           coalesce(trunc(max(valor) FILTER (anio = 2020)), 0)::BIGINT AS inscritos_2020
    FROM enrolment_counts WHERE ocupacion IS NOT NULL GROUP BY ALL
), named AS (
    SELECT *, coalesce(array_to_string([upper(t[1]) || lower(t[2:]) FOR t IN tramos], ''), '') AS ocupacion FROM lines
)
SELECT territorio_id, ocupacion, nivel, inscritos_2019, inscritos_2020, fila_id, count(*) OVER w - 1 AS duplicados
FROM named
WINDOW w AS (PARTITION BY territorio_id, ocupacion)
QUALIFY fila_id = min(fila_id) OVER w
