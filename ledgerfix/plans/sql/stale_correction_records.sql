-- Records of months other than the corrected one, per keys file and month.
WITH kc AS (SELECT r.idFile, f.ref, r.RecInput, substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 16) AS NDG, CASE WHEN regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 24, 6) AS INTEGER) END AS PERIODO_RIF
   FROM reaex6 r JOIN (
     SELECT idFile, CAST(strftime(CAST(arg_min(ts_richiesta, id) AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
     FROM semaforo WHERE tabella = 'REAGDG' GROUP BY idFile) f ON r.idFile = f.idFile), ka AS (SELECT r.idFile, f.ref, r.RecInput, substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 5) AS COD_UO, substring(RecInput, 13, 24) AS NUM_PARTITA, CASE WHEN regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 37, 6) AS INTEGER) END AS PERIODO_RIF
   FROM reaex6 r JOIN (
     SELECT idFile, CAST(strftime(CAST(arg_min(ts_richiesta, id) AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
     FROM semaforo WHERE tabella = 'READDR' GROUP BY idFile) f ON r.idFile = f.idFile),
both_ AS (
  SELECT idFile, 'REAGDG' AS tabella, PERIODO_RIF, ref FROM kc
  UNION ALL
  SELECT idFile, 'READDR', PERIODO_RIF, ref FROM ka
)
SELECT idFile, tabella, PERIODO_RIF, count(*) AS n,
       CAST(((PERIODO_RIF) // 100 * 12 + (PERIODO_RIF) % 100) - ((ref) // 100 * 12 + (ref) % 100) AS INTEGER) AS months_off
FROM both_ WHERE PERIODO_RIF IS NOT NULL AND PERIODO_RIF <> ref
GROUP BY idFile, tabella, PERIODO_RIF, ref
