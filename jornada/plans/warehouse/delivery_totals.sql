-- uses: rates_fact_load, survey_fact_load, informality_fact_load
-- The control totals after a first delivery, in which every fact is new.
SELECT fuente, fecha, count(*) AS filas, count(*) AS nuevas, sum(valor) AS suma
FROM (
    SELECT fuente, (DATE '2009-12-01' + to_months(id_periodo))::DATE AS fecha, valor
    FROM (SELECT fuente, id_periodo, tasa_desocupacion AS valor FROM rates_fact_load
          UNION ALL SELECT fuente, id_periodo, ingreso_laboral FROM survey_fact_load)
    UNION ALL
    SELECT 'DANE_GEIH_EISS', fecha, tasa_informalidad FROM informality_fact_load
)
GROUP BY ALL
