-- Corrected accounts of the most recent READDR request; the accounts entity is
-- configured with the predicate COD_STATO_KTO <> 'S005'.

WITH req AS (
  SELECT idFile, processId, CAST(strftime(CAST(ts_richiesta AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
  FROM semaforo WHERE tabella = 'READDR' ORDER BY id DESC LIMIT 1
), recs AS (
  SELECT r.RecInput FROM reaex6 r WHERE r.idFile = (SELECT idFile FROM req)
), prof AS (
  SELECT count(*) FILTER (WHERE (CASE WHEN RecInput IS NULL THEN 'null record' WHEN NOT regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN 'month field is not an integer' END) IS NOT NULL) AS bad,
         count(*) FILTER (WHERE CASE WHEN regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 37, 6) AS INTEGER) END = (SELECT ref FROM req)) AS elig
  FROM recs
), keys AS (
  SELECT DISTINCT substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 5) AS COD_UO, substring(RecInput, 13, 24) AS NUM_PARTITA, CASE WHEN regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 37, 6) AS INTEGER) END AS PERIODO_RIF FROM recs
), sel AS (
  SELECT s.*, (SELECT ref FROM req) AS num_competenza
  FROM readdr s
  WHERE s.PERIODO_RIF = (SELECT ref FROM req)
    AND EXISTS (SELECT 1 FROM keys k WHERE s.BANCA = k.BANCA AND s.COD_UO = k.COD_UO AND s.NUM_PARTITA = k.NUM_PARTITA AND s.PERIODO_RIF = k.PERIODO_RIF)
    AND (SELECT bad FROM prof) = 0 AND (SELECT elig FROM prof) > 0
    AND (s.COD_STATO_KTO <> 'S005')
)
SELECT BANCA, COD_UO, NUM_PARTITA, COD_PROVN_DATI_RED, FORMA_TECNICA, COD_DIVISA, NDG, PTF_RAPPORTO, ID_MIGRZ_KTO, CANALE_VENDITA, SUB_ID_MIGR_RAPPORTO, UO_PTF_RAPPORTO, COD_STATO_KTO, COD_PRODOTTO_LEGACY, COD_PRODOTTO_RAPPORTO, DESK_RAPPORTO, COD_RAPP_ANAG, COD_TIP_TASSO, DATA_ACCENSIONE, DATA_ESTINZIONE, DATA_SCADENZA, PTF_SPECCHIO, COD_CANALE_PROPOSTA, PRIORITA_DESK_RAPPORTO, DESK_RENDICONTATIVO_RAPPORTO, PRODOTTO_COMMERCIALE_DINAMICO, COD_DIVISIONE, COD_DIVISIONE_COMMERCIALE, DATA_VA, DATA_INS, PERIODO_RIF, num_competenza,
       CAST(row_number() OVER (ORDER BY NUM_PARTITA ASC NULLS FIRST, BANCA ASC NULLS FIRST, COD_UO ASC NULLS FIRST, PERIODO_RIF ASC NULLS FIRST, COD_PROVN_DATI_RED ASC NULLS FIRST, FORMA_TECNICA ASC NULLS FIRST, COD_DIVISA ASC NULLS FIRST, NDG ASC NULLS FIRST, PTF_RAPPORTO ASC NULLS FIRST, ID_MIGRZ_KTO ASC NULLS FIRST, CANALE_VENDITA ASC NULLS FIRST, SUB_ID_MIGR_RAPPORTO ASC NULLS FIRST, UO_PTF_RAPPORTO ASC NULLS FIRST, COD_STATO_KTO ASC NULLS FIRST, COD_PRODOTTO_LEGACY ASC NULLS FIRST, COD_PRODOTTO_RAPPORTO ASC NULLS FIRST, DESK_RAPPORTO ASC NULLS FIRST, COD_RAPP_ANAG ASC NULLS FIRST, COD_TIP_TASSO ASC NULLS FIRST, DATA_ACCENSIONE ASC NULLS FIRST, DATA_ESTINZIONE ASC NULLS FIRST, DATA_SCADENZA ASC NULLS FIRST, PTF_SPECCHIO ASC NULLS FIRST, COD_CANALE_PROPOSTA ASC NULLS FIRST, PRIORITA_DESK_RAPPORTO ASC NULLS FIRST, DESK_RENDICONTATIVO_RAPPORTO ASC NULLS FIRST, PRODOTTO_COMMERCIALE_DINAMICO ASC NULLS FIRST, COD_DIVISIONE ASC NULLS FIRST, COD_DIVISIONE_COMMERCIALE ASC NULLS FIRST, DATA_VA ASC NULLS FIRST, DATA_INS ASC NULLS FIRST, num_competenza ASC NULLS FIRST) AS BIGINT) AS ROW_N,
       CAST(NULL AS VARCHAR) AS COD_ID_UTENTE_RETT,
       (SELECT idFile FROM req) AS COD_ID_FILE_RETT,
       (SELECT processId FROM req) AS ID_PROCESSO
FROM sel
