SELECT territorio_id, (fecha + INTERVAL 1 MONTH)::DATE AS desde, (siguiente - INTERVAL 1 MONTH)::DATE AS hasta,
       (date_diff('month', fecha, siguiente) - 1)::INT AS meses
FROM (
    SELECT territorio_id, fecha, lead(fecha) OVER (PARTITION BY territorio_id ORDER BY fecha) AS siguiente
    FROM monthly_rates WHERE NOT isnan(tasa_desocupacion)
)
WHERE meses > 0
