-- uses: labelled_persons
SELECT id_departamento, sexo, count(*) AS n, avg(inglabo) AS media, stddev_samp(inglabo) AS desviacion,
       min(inglabo) AS minimo, quantile_cont(inglabo, 0.25) AS p25, quantile_cont(inglabo, 0.5) AS mediana,
       quantile_cont(inglabo, 0.75) AS p75, max(inglabo) AS maximo
FROM labelled_persons
WHERE con_ingreso
GROUP BY ALL
