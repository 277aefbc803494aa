-- Every day of 2023-2026 with its weekday (1 Sunday .. 7 Saturday), holiday flag and business-day flag.
WITH days AS (
    SELECT CAST(d AS DATE) AS fecha FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY) r(d)
), hol AS (
    SELECT DISTINCT CAST(h.fecha AS DATE) AS fecha
    FROM (SELECT unnest(from_json(respuesta, '[{"fecha": "VARCHAR"}]')) AS h FROM feriados WHERE respuesta IS NOT NULL)
    WHERE try_cast(h.fecha AS DATE) IS NOT NULL
)
SELECT days.fecha, dayofweek(days.fecha) + 1 AS dia_semana, hol.fecha IS NOT NULL AS feriado,
       hol.fecha IS NULL AND dayofweek(days.fecha) NOT IN (0, 6) AS habil
FROM days LEFT JOIN hol USING (fecha)
