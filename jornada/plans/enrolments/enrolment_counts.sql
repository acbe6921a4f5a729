-- One row per line and year: the count's text, its value if it is a plain decimal, and that value as a whole number.
SELECT *,
       CASE WHEN regexp_full_match(texto, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN texto::DOUBLE END AS valor,
       round_even(valor, 0)::BIGINT AS inscritos
FROM (
    SELECT fila_id, territorio_id, nombre_de_la_ocupaci_n AS ocupacion, nivel,
           unnest([2019, 2020]) AS anio, unnest([n_mero_de_inscritos_2019, n_mero_de_inscritos_2020]) AS texto
    FROM enrolments
)
