-- uses: enrolment_fact_load, rates_fact_load, survey_fact_load, informality_fact_load
-- After a load into an empty warehouse, only the city names of informality facts can lack a parent.
WITH rules (regla, filas, violaciones) AS (
    SELECT 'dim_periodo', 204, 0
    UNION ALL SELECT 'prediccion_td', 0, 0
    UNION ALL SELECT 'dim_departamento', count(DISTINCT codigo_dane), 0 FROM departments
    UNION ALL SELECT 'dim_ciudad', count(DISTINCT (territorio_id, ciudad)), 0 FROM cities
    UNION ALL SELECT 'fact_mercado_laboral' || unnest(['', '->dim_periodo', '->dim_departamento']),
                     (SELECT count(*) FROM rates_fact_load) + (SELECT count(*) FROM survey_fact_load), 0
    UNION ALL SELECT 'fact_demanda_sena' || unnest(['', '->dim_periodo']), count(*), 0 FROM enrolment_fact_load
    UNION ALL SELECT 'fact_informalidad' || unnest(['', '->dim_periodo']), count(*), 0 FROM informality_fact_load
    UNION ALL SELECT 'fact_informalidad->dim_ciudad', count(*), count(*) - count(id_ciudad)
              FROM informality_fact_load
              LEFT JOIN (SELECT DISTINCT ON (territorio_id, ciudad) * FROM cities) USING (territorio_id, ciudad)
)
SELECT *, violaciones = 0 AS ok FROM rules
