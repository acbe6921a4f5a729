-- uses: enrolment_fact_load, rates_fact_load, survey_fact_load
SELECT if(fuente = 'SENA', 'fact_demanda_sena', 'fact_mercado_laboral') AS tabla, fuente, id_periodo,
       (DATE '2009-12-01' + to_months(id_periodo))::DATE AS fecha_inicio,
       count(*) AS filas, count(id_departamento) AS con_departamento, sum(medida) AS suma
FROM (
    SELECT fuente, id_periodo, id_departamento, ingreso_laboral AS medida FROM survey_fact_load
    UNION ALL SELECT fuente, id_periodo, NULL, tasa_desocupacion FROM rates_fact_load
    UNION ALL SELECT fuente, id_periodo, NULL, inscritos FROM enrolment_fact_load
)
GROUP BY fuente, id_periodo
