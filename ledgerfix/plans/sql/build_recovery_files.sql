-- Keys of real months that loads dropped and none took, as records of new files.
WITH files AS (
  SELECT idFile, tabella, list(DISTINCT CAST(strftime(CAST(ts_richiesta AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)) AS refs
  FROM semaforo WHERE tabella IN ('REAGDG', 'READDR') GROUP BY idFile, tabella
), recs AS (
  SELECT f.tabella, f.idFile, f.refs, r.RecInput,
         CASE f.tabella WHEN 'REAGDG' THEN substring(RecInput, 3, 21) ELSE substring(RecInput, 3, 34) END AS fields,
         CASE f.tabella WHEN 'REAGDG' THEN substring(RecInput, 24, 6) ELSE substring(RecInput, 37, 6) END AS month
  FROM reaex6 r JOIN files f USING (idFile)
), passing AS (
  SELECT tabella, idFile FROM recs GROUP BY tabella, idFile
  HAVING bool_and(RecInput IS NOT NULL AND regexp_full_match(month, '[+-]?[0-9]+'))
), keys AS (
  SELECT tabella, fields, TRY_CAST(month AS INTEGER) AS month, bool_or(list_contains(refs, TRY_CAST(month AS INTEGER))) AS taken
  FROM recs JOIN passing USING (tabella, idFile) GROUP BY ALL
)
SELECT tabella || '_' || month AS idFile,
       CASE tabella WHEN 'REAGDG' THEN '01' ELSE '02' END || fields || month AS RecInput, CAST(NULL AS VARCHAR) AS DatiOut
FROM keys WHERE NOT taken AND month BETWEEN 100001 AND 999912 AND month % 100 BETWEEN 1 AND 12
