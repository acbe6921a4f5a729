-- uses: enrolment_counts
SELECT *, 100 * inscritos / nullif(sum(inscritos) OVER (PARTITION BY territorio_id, anio), 0) AS pct
FROM (
    SELECT territorio_id, coalesce(nivel, 'Sin dato') AS nivel, anio, count(*) AS lineas,
           coalesce(sum(inscritos), 0)::BIGINT AS inscritos
    FROM enrolment_counts GROUP BY ALL
)
