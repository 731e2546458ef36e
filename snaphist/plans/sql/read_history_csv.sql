-- Every archive row typed as the ingest job reads it; 'NA' and 'null' are unreadable.
SELECT row_no, feed_id,
       CASE WHEN regexp_full_match(oc, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(oc, '%Y-%m-%d %H:%M:%S') END AS observed_at,
       CASE WHEN regexp_full_match(sr, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(sr, '%Y-%m-%d %H:%M:%S') END AS started_at,
       CASE WHEN regexp_full_match(en, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(en, '%Y-%m-%d %H:%M:%S') END AS ended_at,
       CASE WHEN regexp_full_match(la, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN round_even(CAST(la AS DOUBLE) * 1e5, 0) / 1e5 END AS latitude,
       CASE WHEN regexp_full_match(lo, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN round_even(CAST(lo AS DOUBLE) * 1e5, 0) / 1e5 END AS longitude,
       coalesce(estado, '') AS status, coalesce(seccion, '') AS section, coalesce(evento, '') AS event,
       coalesce(clima, '') AS weather, coalesce(horario_de_corte, '') AS closure_hours,
       coalesce(tipo_de_carretera, '') AS road_type, coalesce(alternativa_de_circulacion_o_desvios, '') AS detour,
       coalesce(restriccion_vehicular, '') AS vehicle_restriction, coalesce(sector, '') AS sector,
       coalesce(trabajos_de_conservacion_vial, '') AS maintenance_work,
       (coalesce(oc, '') = '' OR (regexp_full_match(oc, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_strptime(oc, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
       AND (coalesce(sr, '') = '' OR (regexp_full_match(sr, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_strptime(sr, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
       AND (coalesce(en, '') = '' OR (regexp_full_match(en, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_strptime(en, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
       AND (coalesce(la, '') = '' OR regexp_full_match(la, '[+-]?(\d+(\.\d*)?|\.\d+)'))
       AND (coalesce(lo, '') = '' OR regexp_full_match(lo, '[+-]?(\d+(\.\d*)?|\.\d+)')) AS parsed
FROM (
  SELECT *,
         regexp_replace(fecha_consulta, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS oc,
         regexp_replace(fecha_reporte, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS sr,
         regexp_replace(fecha_fin, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS en,
         regexp_replace(latitud, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS la,
         regexp_replace(longitud, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS lo
  FROM archive_rows
)
