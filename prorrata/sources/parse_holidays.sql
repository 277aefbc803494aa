-- Distinct holiday dates of the stored yearly responses.
SELECT DISTINCT CAST(h.fecha AS DATE) AS fecha, year(CAST(h.fecha AS DATE)) AS anio
FROM (SELECT unnest(from_json(respuesta, '[{"fecha": "VARCHAR"}]')) AS h
      FROM feriados WHERE respuesta IS NOT NULL)
WHERE try_cast(h.fecha AS DATE) IS NOT NULL
