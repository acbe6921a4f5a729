-- uses: labelled_persons
-- The analyses of variance of income without their p-values.
WITH observations AS (
    SELECT inglabo, unnest(['departamento', 'sexo', 'zona', 'educacion', 'rama']) AS factor,
           unnest([id_departamento::VARCHAR, sexo, zona, p6210::VARCHAR, rama2d::VARCHAR]) AS grupo
    FROM labelled_persons WHERE con_ingreso
)
SELECT factor, count(DISTINCT grupo)::INT AS k, count(*) AS n,
       sum((media - general) ** 2) AS sc_entre, sum((inglabo - media) ** 2) AS sc_dentro,
       CASE WHEN k > 1 AND sc_dentro > 0 THEN sc_entre / (k - 1) / (sc_dentro / (n - k)) END AS f
FROM (SELECT *, favg(inglabo) OVER (PARTITION BY factor, grupo) AS media,
             favg(inglabo) OVER (PARTITION BY factor) AS general
      FROM observations WHERE grupo <> 'Sin dato')
GROUP BY factor
