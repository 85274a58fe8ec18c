-- Per customer selected by an OK customer load: loads, first and last month, last file.
WITH reqs AS (
  SELECT DISTINCT ON (id) id, idFile, CAST(strftime(CAST(ts_richiesta AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
  FROM semaforo WHERE tabella = 'REAGDG' ORDER BY id
), prof AS (
  SELECT q.id,
         count(r.idFile) FILTER (WHERE (CASE WHEN r.RecInput IS NULL THEN 'null record' WHEN NOT regexp_full_match(substring(r.RecInput, 24, 6), '[+-]?[0-9]+') THEN 'month field is not an integer' END) IS NOT NULL) AS bad,
         count(r.idFile) FILTER (WHERE CASE WHEN regexp_full_match(substring(r.RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(r.RecInput, 24, 6) AS INTEGER) END = q.ref) AS elig
  FROM reqs q LEFT JOIN reaex6 r ON r.idFile = q.idFile GROUP BY q.id
), ok AS (
  SELECT q.* FROM reqs q JOIN prof p ON p.id = q.id WHERE p.bad = 0 AND p.elig > 0
), keys AS (
  SELECT DISTINCT o.id, o.idFile, substring(r.RecInput, 3, 5) AS BANCA, substring(r.RecInput, 8, 16) AS NDG, CASE WHEN regexp_full_match(substring(r.RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(r.RecInput, 24, 6) AS INTEGER) END AS PERIODO_RIF
  FROM ok o JOIN reaex6 r ON r.idFile = o.idFile
  WHERE CASE WHEN regexp_full_match(substring(r.RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(r.RecInput, 24, 6) AS INTEGER) END = o.ref
), sel AS (
  SELECT k.id, k.idFile, s.BANCA, s.NDG, s.PERIODO_RIF
  FROM reagdg s JOIN keys k ON s.BANCA = k.BANCA AND s.NDG = k.NDG AND s.PERIODO_RIF = k.PERIODO_RIF
)
SELECT BANCA, NDG, count(DISTINCT id) AS loads, min(PERIODO_RIF) AS first_month,
       max(PERIODO_RIF) AS last_month, arg_max(idFile, id) AS last_file
FROM sel GROUP BY ALL
