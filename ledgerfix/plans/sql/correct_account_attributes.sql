-- Attributes of the accounts corrected by the most recent REAATR request.

WITH req AS (
  SELECT idFile, processId, CAST(strftime(CAST(ts_richiesta AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
  FROM semaforo WHERE tabella = 'REAATR' ORDER BY id DESC LIMIT 1
), recs AS (
  SELECT r.RecInput FROM reaex6 r WHERE r.idFile = (SELECT idFile FROM req)
), prof AS (
  SELECT count(*) FILTER (WHERE (CASE WHEN RecInput IS NULL THEN 'null record' WHEN NOT regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN 'month field is not an integer' END) IS NOT NULL) AS bad,
         count(*) FILTER (WHERE CASE WHEN regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 37, 6) AS INTEGER) END = (SELECT ref FROM req)) AS elig
  FROM recs
), keys AS (
  SELECT DISTINCT substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 5) AS COD_UO, substring(RecInput, 13, 24) AS NUM_PARTITA, CASE WHEN regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 37, 6) AS INTEGER) END AS PERIODO_RIF FROM recs
), parents AS (
  SELECT s.*
  FROM readdr s
  WHERE s.PERIODO_RIF = (SELECT ref FROM req)
    AND EXISTS (SELECT 1 FROM keys k WHERE s.BANCA = k.BANCA AND s.COD_UO = k.COD_UO AND s.NUM_PARTITA = k.NUM_PARTITA AND s.PERIODO_RIF = k.PERIODO_RIF)
    AND (SELECT bad FROM prof) = 0 AND (SELECT elig FROM prof) > 0
), sel AS (
  SELECT a.BANCA, a.COD_UO, a.NUM_PARTITA, a.VALORE_ATTRIBUTO, a.COD_ATTRIBUTO, a.DATA_INS, (SELECT ref FROM req) AS num_competenza, p.DATA_VA
  FROM reaatr a JOIN parents p ON a.BANCA = p.BANCA AND a.COD_UO = p.COD_UO AND a.NUM_PARTITA = p.NUM_PARTITA
)
SELECT BANCA, COD_UO, NUM_PARTITA, VALORE_ATTRIBUTO, COD_ATTRIBUTO, DATA_INS, num_competenza,
       CAST(row_number() OVER (ORDER BY BANCA ASC NULLS FIRST, COD_UO ASC NULLS FIRST, NUM_PARTITA ASC NULLS FIRST, COD_ATTRIBUTO ASC NULLS FIRST, VALORE_ATTRIBUTO ASC NULLS FIRST, DATA_INS ASC NULLS FIRST, num_competenza ASC NULLS FIRST, DATA_VA ASC NULLS FIRST) AS BIGINT) AS ROW_N,
       DATA_VA,
       CAST(NULL AS VARCHAR) AS COD_ID_UTENTE_RETT,
       (SELECT idFile FROM req) AS COD_ID_FILE_RETT,
       (SELECT processId FROM req) AS ID_PROCESSO
FROM sel
