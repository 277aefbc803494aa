-- Buildings sheet: valid rows, one per building number, lowest fila first.
WITH t AS (
    SELECT fila,
           regexp_extract(trim(consorcio, ' ' || chr(9) || chr(13) || chr(10)), '^(?i)consorcio[ \t]+([0-9]+)$', 1) AS num,
           trim(nombre_consorcio, ' ' || chr(9) || chr(13) || chr(10)) AS nombre,
           trim(domicilio, ' ' || chr(9) || chr(13) || chr(10)) AS direccion,
           trim(cant_unidades, ' ' || chr(9) || chr(13) || chr(10)) AS cant,
           trim(m2_totales, ' ' || chr(9) || chr(13) || chr(10)) AS m2
    FROM raw_consorcios
), v AS (
    SELECT fila, try_cast(num AS BIGINT) AS idConsorcio, nombre, direccion,
           CASE WHEN regexp_full_match(cant, '[0-9]+') THEN try_cast(cant AS INTEGER) END AS cant_i,
           CASE WHEN regexp_full_match(m2, '[0-9]+') THEN try_cast(m2 AS INTEGER) END AS m2_i
    FROM t
    WHERE num <> ''
)
SELECT idConsorcio, nombre, direccion, cant_i AS cantidadUnidadesFuncionales, m2_i AS metrosCuadradosTotales,
       CAST(NULL AS DATE) AS fechaBaja
FROM v
WHERE idConsorcio > 0 AND nombre <> '' AND direccion <> '' AND cant_i > 0 AND m2_i > 0
QUALIFY row_number() OVER (PARTITION BY idConsorcio ORDER BY fila) = 1
