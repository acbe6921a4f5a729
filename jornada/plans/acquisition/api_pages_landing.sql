WITH responses AS (
    SELECT *, CASE WHEN estado = 200 AND json_valid(cuerpo) THEN cuerpo::JSON END AS body FROM api_pages
), pages AS (
    SELECT territorio_id, desde,
           arg_min(json_extract(body, '$[*]'), respuesta_id) FILTER (
               json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
           ) AS records
    FROM responses GROUP BY ALL
), counted AS (
    SELECT * FROM pages
    QUALIFY min(coalesce(len(records), 0)) OVER (PARTITION BY territorio_id ORDER BY desde) > 0
)
SELECT territorio_id, desde, posicion::INT AS posicion,
       r ->> 'nombre_de_la_ocupaci_n' AS nombre_de_la_ocupaci_n, r ->> 'nivel' AS nivel,
       r ->> 'n_mero_de_inscritos_2019' AS n_mero_de_inscritos_2019,
       r ->> 'n_mero_de_inscritos_2020' AS n_mero_de_inscritos_2020
FROM (SELECT territorio_id, desde, unnest(records) AS r, unnest(range(len(records))) AS posicion FROM counted)
