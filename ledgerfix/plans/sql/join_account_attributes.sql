-- Attributes of the parents selected by the most recent REAATR request's file.
WITH req AS (
  SELECT idFile, processId, CAST(strftime(CAST(ts_richiesta AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
  FROM semaforo WHERE tabella = 'REAATR' ORDER BY id DESC LIMIT 1
), keys AS (
  SELECT DISTINCT substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 5) AS COD_UO, substring(RecInput, 13, 24) AS NUM_PARTITA, CASE WHEN regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 37, 6) AS INTEGER) END AS PERIODO_RIF FROM reaex6 WHERE idFile = (SELECT idFile FROM req)
), parents AS (
  SELECT s.* FROM readdr s
  WHERE s.PERIODO_RIF = (SELECT ref FROM req) AND EXISTS (SELECT 1 FROM keys k WHERE s.BANCA = k.BANCA AND s.COD_UO = k.COD_UO AND s.NUM_PARTITA = k.NUM_PARTITA AND s.PERIODO_RIF = k.PERIODO_RIF)
)
SELECT a.BANCA, a.COD_UO, a.NUM_PARTITA, a.VALORE_ATTRIBUTO, a.COD_ATTRIBUTO, a.DATA_INS, p.DATA_VA
FROM reaatr a JOIN parents p ON a.BANCA = p.BANCA AND a.COD_UO = p.COD_UO AND a.NUM_PARTITA = p.NUM_PARTITA
