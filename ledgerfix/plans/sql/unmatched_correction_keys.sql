-- Last-month customer keys of REAGDG files that match no customer row.
WITH k AS (SELECT r.idFile, f.ref, r.RecInput, substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 16) AS NDG, CASE WHEN regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 24, 6) AS INTEGER) END AS PERIODO_RIF
   FROM reaex6 r JOIN (
     SELECT idFile, CAST(strftime(CAST(arg_min(ts_richiesta, id) AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
     FROM semaforo WHERE tabella = 'REAGDG' GROUP BY idFile) f ON r.idFile = f.idFile)
SELECT idFile, BANCA, NDG, PERIODO_RIF, count(*) AS n
FROM k
WHERE PERIODO_RIF = ref
  AND NOT EXISTS (SELECT 1 FROM reagdg s WHERE s.BANCA = k.BANCA AND s.NDG = k.NDG AND s.PERIODO_RIF = k.PERIODO_RIF)
GROUP BY ALL
