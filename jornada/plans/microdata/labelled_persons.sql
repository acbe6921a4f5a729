-- Each person of the yearly folders once, with year, department and labels.
SELECT p.*, carpeta::INT AS anio, id_departamento,
       CASE p6020 WHEN 1 THEN 'Hombre' WHEN 2 THEN 'Mujer' ELSE 'Sin dato' END AS sexo,
       CASE clase WHEN 1 THEN 'Cabecera' WHEN 2 THEN 'Resto' ELSE 'Sin dato' END AS zona,
       inglabo > 0 AND NOT isnan(inglabo) AS con_ingreso,
       mes BETWEEN 1 AND 12 AND p6040 >= 15 AND fex > 0 AND NOT isnan(fex) AS ponderable
FROM (SELECT DISTINCT ON (persona_id) * FROM survey_persons WHERE carpeta IN ('2024', '2025')) p
LEFT JOIN departments ON codigo_dane = if(length(dpto) = 1, '0', '') || dpto
