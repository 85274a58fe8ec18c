-- Attributes of the parents selected by the most recent REAATN request's file.
WITH req AS (
  SELECT idFile, processId, CAST(strftime(CAST(ts_richiesta AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
  FROM semaforo WHERE tabella = 'REAATN' ORDER BY id DESC LIMIT 1
), keys AS (
  SELECT DISTINCT substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 16) AS NDG, CASE WHEN regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 24, 6) AS INTEGER) END AS PERIODO_RIF FROM reaex6 WHERE idFile = (SELECT idFile FROM req)
), parents AS (
  SELECT s.* FROM reagdg s
  WHERE s.PERIODO_RIF = (SELECT ref FROM req) AND EXISTS (SELECT 1 FROM keys k WHERE s.BANCA = k.BANCA AND s.NDG = k.NDG AND s.PERIODO_RIF = k.PERIODO_RIF)
)
SELECT a.BANCA, a.NDG, a.COD_ATTRIBUTO, a.VALORE_ATTRIBUTO, a.DATA_INS, p.DATA_VA
FROM reaatn a JOIN parents p ON a.BANCA = p.BANCA AND a.NDG = p.NDG
