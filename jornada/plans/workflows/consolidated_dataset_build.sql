-- uses: series_clean, enrolment_clean
SELECT territorio_id, fecha, anio, trimestre, tasa_desocupacion, tasa_ocupacion, tasa_global_participacion,
       (CASE anio WHEN 2019 THEN total_2019 WHEN 2020 THEN total_2020 END)::BIGINT AS total_inscritos_sena
FROM series_clean
LEFT JOIN (SELECT territorio_id, sum(inscritos_2019) AS total_2019, sum(inscritos_2020) AS total_2020
           FROM enrolment_clean GROUP BY ALL) USING (territorio_id)
