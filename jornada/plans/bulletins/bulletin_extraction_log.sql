-- uses: bulletin_outcomes
SELECT territorio_id, nombre, paginas, resultado, fecha, tasas[1] AS tasa_desocupacion FROM bulletin_outcomes
