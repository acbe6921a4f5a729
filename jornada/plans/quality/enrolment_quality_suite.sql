-- uses: enrolment_counts
WITH lines AS (
    SELECT territorio_id, count(*) AS registros,
           count(DISTINCT [nombre_de_la_ocupaci_n, nivel, n_mero_de_inscritos_2019, n_mero_de_inscritos_2020])
               AS distintas,
           [count(nullif(nombre_de_la_ocupaci_n, '')), count(nullif(nivel, '')),
            count(nullif(n_mero_de_inscritos_2019, '')), count(nullif(n_mero_de_inscritos_2020, ''))] AS llenas
    FROM enrolments GROUP BY ALL
), counts AS (
    SELECT territorio_id, count(*) FILTER (texto <> '' AND valor IS NULL) AS no_numericos,
           count(*) FILTER (valor < 0) AS negativos
    FROM enrolment_counts GROUP BY ALL
)
SELECT territorio_id, registros, registros - distintas AS duplicados,
       (4 * registros - list_sum(llenas))::BIGINT AS nulos,
       100 * (registros - list_min(llenas)) / registros AS max_pct_nulos, no_numericos, negativos,
       if(max_pct_nulos > 20, 'ADVERTENCIA', 'OK') AS estado, negativos = 0 AS pruebas_ok
FROM lines JOIN counts USING (territorio_id)
