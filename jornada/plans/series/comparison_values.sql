-- uses: unemployment_series
SELECT territorio_id, 'externa' AS grupo, tasa
FROM (SELECT DISTINCT * FROM external_rates)
WHERE anio BETWEEN 2015 AND 2024 AND NOT isnan(tasa)
UNION ALL
SELECT territorio_id, if(year(fecha) <= 2024, 'serie_2023_2024', 'serie_2025_2026'), tasa_desocupacion
FROM unemployment_series
WHERE year(fecha) BETWEEN 2023 AND 2026
