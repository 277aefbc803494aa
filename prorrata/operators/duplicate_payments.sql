-- Payment ids on two or more raw lines and how many distinct versions they carry.
SELECT CAST(trim(id_pago, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS idPago,
       count(*) AS filas,
       count(DISTINCT (coalesce(trim(fecha, ' ' || chr(9) || chr(13) || chr(10)), chr(1)) || chr(0) ||
                       coalesce(trim(cuenta, ' ' || chr(9) || chr(13) || chr(10)), chr(1)) || chr(0) ||
                       coalesce(regexp_replace(valor, '\s', '', 'g'), chr(1)))) AS versiones,
       min(lote) AS primerLote, max(lote) AS ultimoLote,
       count(DISTINCT (coalesce(trim(fecha, ' ' || chr(9) || chr(13) || chr(10)), chr(1)) || chr(0) ||
                       coalesce(trim(cuenta, ' ' || chr(9) || chr(13) || chr(10)), chr(1)) || chr(0) ||
                       coalesce(regexp_replace(valor, '\s', '', 'g'), chr(1)))) = 1 AS iguales
FROM raw_pagos
WHERE regexp_full_match(trim(id_pago, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]{1,18}')
GROUP BY 1
HAVING count(*) >= 2
