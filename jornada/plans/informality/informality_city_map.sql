-- uses: city_rates
SELECT r.territorio_id, r.ciudad, fecha, tasa_informalidad, id_ciudad, latitud, longitud, region,
       latitud IS NOT NULL AND longitud IS NOT NULL AS ubicada
FROM city_rates r
LEFT JOIN cities c
  ON c.territorio_id = r.territorio_id
 AND regexp_replace(strip_accents(lower(c.ciudad)), '[^\pL\pN]', '', 'g')
   = regexp_replace(strip_accents(lower(r.ciudad)), '[^\pL\pN]', '', 'g')
QUALIFY row_number() OVER (PARTITION BY r.territorio_id, r.ciudad ORDER BY fecha DESC, id_ciudad) = 1
