-- uses: enrolment_counts
SELECT (row_number() OVER (ORDER BY sum(inscritos) DESC, ocupacion NULLS LAST))::INT AS puesto,
       ocupacion, sum(inscritos)::BIGINT AS total
FROM enrolment_counts
WHERE inscritos IS NOT NULL
GROUP BY ocupacion
QUALIFY puesto <= 10
