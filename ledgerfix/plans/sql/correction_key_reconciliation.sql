-- Per customer or account file: stale, repeated, unknown and matched records.
WITH k_REAGDG AS (SELECT r.idFile, f.ref, r.RecInput, substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 16) AS NDG, CASE WHEN regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 24, 6) AS INTEGER) END AS PERIODO_RIF
   FROM reaex6 r JOIN (
     SELECT idFile, CAST(strftime(CAST(arg_min(ts_richiesta, id) AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
     FROM semaforo WHERE tabella = 'REAGDG' GROUP BY idFile) f ON r.idFile = f.idFile),
d_REAGDG AS (SELECT DISTINCT idFile, BANCA, NDG, PERIODO_RIF FROM k_REAGDG WHERE PERIODO_RIF = ref),
k_READDR AS (SELECT r.idFile, f.ref, r.RecInput, substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 5) AS COD_UO, substring(RecInput, 13, 24) AS NUM_PARTITA, CASE WHEN regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 37, 6) AS INTEGER) END AS PERIODO_RIF
   FROM reaex6 r JOIN (
     SELECT idFile, CAST(strftime(CAST(arg_min(ts_richiesta, id) AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
     FROM semaforo WHERE tabella = 'READDR' GROUP BY idFile) f ON r.idFile = f.idFile),
d_READDR AS (SELECT DISTINCT idFile, BANCA, COD_UO, NUM_PARTITA, PERIODO_RIF FROM k_READDR WHERE PERIODO_RIF = ref)
SELECT f.idFile, 'REAGDG' AS tabella,
    CAST((SELECT count(*) FROM k_REAGDG k WHERE k.idFile = f.idFile) AS BIGINT) AS records,
    CAST((SELECT count(*) FROM k_REAGDG k WHERE k.idFile = f.idFile AND (k.RecInput IS NULL OR k.PERIODO_RIF IS NULL)) AS BIGINT) AS malformed,
    CAST((SELECT count(*) FROM k_REAGDG k WHERE k.idFile = f.idFile AND k.PERIODO_RIF IS NOT NULL AND k.PERIODO_RIF <> k.ref) AS BIGINT) AS stale,
    CAST((SELECT count(*) FROM k_REAGDG k WHERE k.idFile = f.idFile AND k.PERIODO_RIF = k.ref) AS BIGINT) AS eligible,
    CAST((SELECT count(*) FROM d_REAGDG d WHERE d.idFile = f.idFile) AS BIGINT) AS distinct_keys,
    CAST((SELECT count(*) FROM k_REAGDG k WHERE k.idFile = f.idFile AND k.PERIODO_RIF = k.ref)
       - (SELECT count(*) FROM d_REAGDG d WHERE d.idFile = f.idFile) AS BIGINT) AS repeated,
    CAST((SELECT count(*) FROM d_REAGDG d WHERE d.idFile = f.idFile
          AND NOT EXISTS (SELECT 1 FROM reagdg s WHERE s.BANCA = d.BANCA AND s.NDG = d.NDG AND s.PERIODO_RIF = d.PERIODO_RIF)) AS BIGINT) AS unknown_keys,
    CAST((SELECT count(*) FROM d_REAGDG d JOIN reagdg s ON s.BANCA = d.BANCA AND s.NDG = d.NDG AND s.PERIODO_RIF = d.PERIODO_RIF WHERE d.idFile = f.idFile) AS BIGINT) AS matched_rows
  FROM (SELECT DISTINCT idFile FROM semaforo WHERE tabella = 'REAGDG') f
UNION ALL
SELECT f.idFile, 'READDR' AS tabella,
    CAST((SELECT count(*) FROM k_READDR k WHERE k.idFile = f.idFile) AS BIGINT) AS records,
    CAST((SELECT count(*) FROM k_READDR k WHERE k.idFile = f.idFile AND (k.RecInput IS NULL OR k.PERIODO_RIF IS NULL)) AS BIGINT) AS malformed,
    CAST((SELECT count(*) FROM k_READDR k WHERE k.idFile = f.idFile AND k.PERIODO_RIF IS NOT NULL AND k.PERIODO_RIF <> k.ref) AS BIGINT) AS stale,
    CAST((SELECT count(*) FROM k_READDR k WHERE k.idFile = f.idFile AND k.PERIODO_RIF = k.ref) AS BIGINT) AS eligible,
    CAST((SELECT count(*) FROM d_READDR d WHERE d.idFile = f.idFile) AS BIGINT) AS distinct_keys,
    CAST((SELECT count(*) FROM k_READDR k WHERE k.idFile = f.idFile AND k.PERIODO_RIF = k.ref)
       - (SELECT count(*) FROM d_READDR d WHERE d.idFile = f.idFile) AS BIGINT) AS repeated,
    CAST((SELECT count(*) FROM d_READDR d WHERE d.idFile = f.idFile
          AND NOT EXISTS (SELECT 1 FROM readdr s WHERE s.BANCA = d.BANCA AND s.COD_UO = d.COD_UO AND s.NUM_PARTITA = d.NUM_PARTITA AND s.PERIODO_RIF = d.PERIODO_RIF)) AS BIGINT) AS unknown_keys,
    CAST((SELECT count(*) FROM d_READDR d JOIN readdr s ON s.BANCA = d.BANCA AND s.COD_UO = d.COD_UO AND s.NUM_PARTITA = d.NUM_PARTITA AND s.PERIODO_RIF = d.PERIODO_RIF WHERE d.idFile = f.idFile) AS BIGINT) AS matched_rows
  FROM (SELECT DISTINCT idFile FROM semaforo WHERE tabella = 'READDR') f
