-- Bank payment lines: digit ids, peso amounts with up to three decimals, day-first
-- dates (NULL when impossible), one payment per id at the lowest fila.
WITH t AS (
    SELECT fila, lote,
           trim(id_pago, ' ' || chr(9) || chr(13) || chr(10)) AS id_t,
           replace(regexp_replace(valor, '[$\s.]', '', 'g'), ',', '.') AS v,
           trim(fecha, ' ' || chr(9) || chr(13) || chr(10)) AS f,
           trim(cuenta, ' ' || chr(9) || chr(13) || chr(10)) AS cuentaOrigen
    FROM raw_pagos
), ok AS (
    SELECT *, CAST(id_t AS BIGINT) AS idPago, try_cast(v AS DECIMAL(13,3)) AS importe
    FROM t
    WHERE regexp_full_match(id_t, '[0-9]{1,18}') AND regexp_full_match(v, '-?[0-9]+(\.[0-9]{1,3})?')
      AND try_cast(v AS DECIMAL(13,3)) IS NOT NULL
)
SELECT idPago,
       CASE WHEN regexp_full_match(f, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(f, '%d/%m/%Y')::DATE END AS fecha,
       cuentaOrigen, importe, false AS estaAsociado, CAST(NULL AS BIGINT) AS idDetalleExpensa, lote
FROM ok
QUALIFY row_number() OVER (PARTITION BY idPago ORDER BY fila) = 1
