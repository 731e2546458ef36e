-- The imported archive: one row per key (feed_id, started_at, latitude, longitude; nulls equal),
-- from its parsable row with the smallest row_no.  Blank, 'NA' and 'null' dates and coordinates
-- are missing; other unreadable ones make the row unparsable.
SELECT feed_id, observed_at, started_at, ended_at, latitude, longitude, status, section, event, weather,
       closure_hours, road_type, detour, vehicle_restriction, sector, maintenance_work
FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id, started_at, latitude, longitude ORDER BY row_no) AS rn
  FROM (
    SELECT row_no, feed_id,
           CASE WHEN oc IS NULL OR oc IN ('', 'NA', 'null') THEN NULL
                WHEN regexp_full_match(oc, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(oc, '%Y-%m-%d %H:%M:%S') END AS observed_at,
           CASE WHEN sr IS NULL OR sr IN ('', 'NA', 'null') THEN NULL
                WHEN regexp_full_match(sr, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(sr, '%Y-%m-%d %H:%M:%S') END AS started_at,
           CASE WHEN en IS NULL OR en IN ('', 'NA', 'null') THEN NULL
                WHEN regexp_full_match(en, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(en, '%Y-%m-%d %H:%M:%S') END AS ended_at,
           CASE WHEN la IS NULL OR la IN ('', 'NA', 'null') THEN NULL
                WHEN regexp_full_match(la, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN round_even(CAST(la AS DOUBLE) * 1e5, 0) / 1e5 END AS latitude,
           CASE WHEN lo IS NULL OR lo IN ('', 'NA', 'null') THEN NULL
                WHEN regexp_full_match(lo, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN round_even(CAST(lo AS DOUBLE) * 1e5, 0) / 1e5 END AS longitude,
           (oc IS NULL OR oc IN ('', 'NA', 'null') OR try_strptime(oc, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND regexp_full_match(oc, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'))
           AND (sr IS NULL OR sr IN ('', 'NA', 'null') OR try_strptime(sr, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND regexp_full_match(sr, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'))
           AND (en IS NULL OR en IN ('', 'NA', 'null') OR try_strptime(en, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND regexp_full_match(en, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'))
           AND (la IS NULL OR la IN ('', 'NA', 'null') OR regexp_full_match(la, '[+-]?(\d+(\.\d*)?|\.\d+)'))
           AND (lo IS NULL OR lo IN ('', 'NA', 'null') OR regexp_full_match(lo, '[+-]?(\d+(\.\d*)?|\.\d+)')) AS parsed,
           coalesce(estado, '') AS status, coalesce(seccion, '') AS section, coalesce(evento, '') AS event,
           coalesce(clima, '') AS weather, coalesce(horario_de_corte, '') AS closure_hours,
           coalesce(tipo_de_carretera, '') AS road_type, coalesce(alternativa_de_circulacion_o_desvios, '') AS detour,
           coalesce(restriccion_vehicular, '') AS vehicle_restriction, coalesce(sector, '') AS sector,
           coalesce(trabajos_de_conservacion_vial, '') AS maintenance_work
    FROM (
      SELECT *,
             regexp_replace(fecha_consulta, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS oc,
             regexp_replace(fecha_reporte, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS sr,
             regexp_replace(fecha_fin, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS en,
             regexp_replace(latitud, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS la,
             regexp_replace(longitud, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS lo
      FROM archive_rows
    )
  )
  WHERE parsed
)
WHERE rn = 1
