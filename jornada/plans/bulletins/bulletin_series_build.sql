-- uses: bulletin_outcomes
SELECT *, round(tasa_desocupacion - lag(tasa_desocupacion, 12) OVER (PARTITION BY territorio_id ORDER BY fecha), 2)
              AS variacion_anual_td
FROM (
    SELECT territorio_id, fecha, tasas[1] AS tasa_desocupacion, tasas[2] AS tasa_ocupacion,
           tasas[3] AS tasa_global_participacion, nombre AS fuente_archivo
    FROM bulletin_outcomes
    WHERE tasas IS NOT NULL
    QUALIFY nombre = min(nombre) OVER (PARTITION BY territorio_id, fecha)
)
