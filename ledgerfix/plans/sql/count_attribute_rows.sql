-- Attribute rows each REAATN or REAATR file's extract returns after the parent join,
-- with last month taken before the most recent request's date.
WITH files AS (
  SELECT DISTINCT idFile, tabella FROM semaforo WHERE tabella IN ('REAATN', 'REAATR')
), ck AS (SELECT DISTINCT idFile, substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 16) AS NDG, CASE WHEN regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 24, 6) AS INTEGER) END AS PERIODO_RIF FROM reaex6
     WHERE idFile IN (SELECT idFile FROM semaforo WHERE tabella = 'REAATN')),
ak AS (SELECT DISTINCT idFile, substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 5) AS COD_UO, substring(RecInput, 13, 24) AS NUM_PARTITA, CASE WHEN regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 37, 6) AS INTEGER) END AS PERIODO_RIF FROM reaex6
     WHERE idFile IN (SELECT idFile FROM semaforo WHERE tabella = 'REAATR')),
cp AS (SELECT k.idFile, s.BANCA, s.NDG FROM reagdg s JOIN ck k ON s.BANCA = k.BANCA AND s.NDG = k.NDG AND s.PERIODO_RIF = k.PERIODO_RIF WHERE k.PERIODO_RIF = CAST(strftime(CAST((SELECT max(ts_richiesta) FROM semaforo) AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)),
ap AS (SELECT k.idFile, s.BANCA, s.COD_UO, s.NUM_PARTITA FROM readdr s JOIN ak k ON s.BANCA = k.BANCA AND s.COD_UO = k.COD_UO AND s.NUM_PARTITA = k.NUM_PARTITA AND s.PERIODO_RIF = k.PERIODO_RIF WHERE k.PERIODO_RIF = CAST(strftime(CAST((SELECT max(ts_richiesta) FROM semaforo) AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)),
counts AS (
  SELECT p.idFile, 'REAATN' AS tabella, count(*) AS n
  FROM reaatn a JOIN cp p ON a.BANCA = p.BANCA AND a.NDG = p.NDG GROUP BY ALL
  UNION ALL
  SELECT p.idFile, 'REAATR', count(*)
  FROM reaatr a JOIN ap p ON a.BANCA = p.BANCA AND a.COD_UO = p.COD_UO AND a.NUM_PARTITA = p.NUM_PARTITA
  GROUP BY ALL
)
SELECT f.idFile, f.tabella, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM files f LEFT JOIN counts c ON c.idFile = f.idFile AND c.tabella = f.tabella
