-- uses: source_comparison_groups
-- The pairwise comparison without its p-values.
SELECT territorio_id, a.grupo AS grupo_a, b.grupo AS grupo_b, a.n AS n_a, b.n AS n_b,
       round(b.media - a.media, 6) AS diferencia
FROM source_comparison_groups a JOIN source_comparison_groups b USING (territorio_id)
WHERE a.grupo < b.grupo
  AND territorio_id IN (SELECT territorio_id FROM source_comparison_groups WHERE minimo < maximo)
