-- uses: labelled_persons
WITH boxes AS (
    SELECT anio, rama2d, count(*) AS n, quantile_cont(inglabo, 0.25) AS q1, quantile_cont(inglabo, 0.5) AS mediana,
           quantile_cont(inglabo, 0.75) AS q3, list(inglabo) AS valores
    FROM labelled_persons WHERE con_ingreso AND rama2d IS NOT NULL GROUP BY ALL
)
SELECT anio, rama2d, n, q1, mediana, q3, least(list_min(dentro), q1) AS bigote_inf,
       greatest(list_max(dentro), q3) AS bigote_sup, n - len(dentro) AS atipicos
FROM (SELECT *, [v FOR v IN valores IF v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS dentro FROM boxes)
