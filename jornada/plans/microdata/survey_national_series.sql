WITH persons AS (
    (SELECT DISTINCT ON (persona_id) * FROM survey_history WHERE carpeta IN ('2021', '2022', '2023'))
    UNION ALL BY NAME
    (SELECT DISTINCT ON (persona_id) * FROM survey_persons WHERE carpeta IN ('2024', '2025'))
), months AS (
    SELECT make_date(carpeta::INT, mes, 1) AS fecha, count(*) AS personas,
           100 * sum(if(condicion = 2, fex, 0)) / sum(fex) FILTER (condicion < 3) AS tasa_desocupacion,
           100 * sum(if(condicion = 1, fex, 0)) / sum(fex) AS tasa_ocupacion,
           100 * sum(if(condicion < 3, fex, 0)) / sum(fex) AS tasa_global_participacion
    FROM persons
    WHERE mes BETWEEN 1 AND 12 AND p6040 >= 15 AND fex > 0 AND NOT isnan(fex) AND condicion IN (1, 2, 3)
    GROUP BY ALL
)
SELECT *, round(tasa_desocupacion - lag(tasa_desocupacion, 12) OVER series, 2) AS variacion_anual_td,
       lag(tasa_desocupacion, 1) OVER series AS lag1, lag(tasa_desocupacion, 2) OVER series AS lag2,
       lag(tasa_desocupacion, 3) OVER series AS lag3, lag(tasa_desocupacion, 12) OVER series AS lag12,
       round(avg(tasa_desocupacion) OVER (series ROWS 2 PRECEDING), 3) AS ma3,
       round(avg(tasa_desocupacion) OVER (series ROWS 5 PRECEDING), 3) AS ma6
FROM months
WINDOW series AS (ORDER BY fecha)
