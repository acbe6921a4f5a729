WITH rules (regla, filas, violaciones) AS (
    SELECT 'codigo_unico', count(*), count(*) - count(DISTINCT codigo_dane) FROM departments
    UNION ALL SELECT 'ciudad_unica', count(*), count(*) - count(DISTINCT (territorio_id, ciudad)) FROM cities
    UNION ALL SELECT 'prediccion_unica', count(*), count(*) - count(DISTINCT (territorio_id, fecha))
              FROM stored_forecasts
    UNION ALL SELECT 'serie_periodo', count(*), count(*) FILTER (anio < 2010 OR anio > 2026) FROM monthly_rates
    UNION ALL SELECT 'encuesta_departamento', count(*),
                     count(dpto) FILTER (if(length(dpto) = 1, '0', '') || dpto
                                         NOT IN (SELECT codigo_dane FROM departments))
              FROM survey_persons
    UNION ALL SELECT 'encuesta_mes_nulo', count(*), count(*) - count(mes) FROM survey_persons
    UNION ALL SELECT 'encuesta_mes_rango', count(*), count(*) FILTER (mes < 1 OR mes > 12) FROM survey_persons
    UNION ALL SELECT 'ocupacion_largo', count(*), count(*) FILTER (length(nombre_de_la_ocupaci_n) > 150) FROM enrolments
    UNION ALL SELECT 'nivel_largo', count(*), count(*) FILTER (length(nivel) > 100) FROM enrolments
)
SELECT *, violaciones = 0 AS ok FROM rules
