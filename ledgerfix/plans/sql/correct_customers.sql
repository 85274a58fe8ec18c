-- Corrected customers of the most recent REAGDG request.

WITH req AS (
  SELECT idFile, processId, CAST(strftime(CAST(ts_richiesta AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
  FROM semaforo WHERE tabella = 'REAGDG' ORDER BY id DESC LIMIT 1
), recs AS (
  SELECT r.RecInput FROM reaex6 r WHERE r.idFile = (SELECT idFile FROM req)
), prof AS (
  SELECT count(*) FILTER (WHERE (CASE WHEN RecInput IS NULL THEN 'null record' WHEN NOT regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN 'month field is not an integer' END) IS NOT NULL) AS bad,
         count(*) FILTER (WHERE CASE WHEN regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 24, 6) AS INTEGER) END = (SELECT ref FROM req)) AS elig
  FROM recs
), keys AS (
  SELECT DISTINCT substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 16) AS NDG, CASE WHEN regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 24, 6) AS INTEGER) END AS PERIODO_RIF FROM recs
), sel AS (
  SELECT s.*, (SELECT ref FROM req) AS num_competenza
  FROM reagdg s
  WHERE s.PERIODO_RIF = (SELECT ref FROM req)
    AND EXISTS (SELECT 1 FROM keys k WHERE s.BANCA = k.BANCA AND s.NDG = k.NDG AND s.PERIODO_RIF = k.PERIODO_RIF)
    AND (SELECT bad FROM prof) = 0 AND (SELECT elig FROM prof) > 0
    
)
SELECT BANCA, NDG, INTESTAZIONE, CODICE_FISCALE, COD_TIP_NDG, COD_PIVA, COD_STATO_NDG, COD_SPECIE_GIURIDICA, COD_UO_CAPOFILA, DATA_NASC_COST, COD_COMUNE_NASCITA, COD_PROVNC_NASCT_COST, COD_CAP_RESIDENZA, DES_COMUNE_RESIDENZA, COD_PROVINCIA_RESIDENZA, COD_SOTTOSEGMENTO_ECONOMICO, COD_SOTTOSEGMENTO_COMMERCIALE, COD_CLI_NOPROFIT, COD_SEGMENTO_ECONOMICO, COD_PTF_CDG, COD_PTF_SPECCHIO, COD_UTENZA_MODULO, COD_SEGM_CDG, COD_DESK_CLIENTE, CLASSE_SOA_UO_PTF, COD_MODULO_CDG, COD_GESTORE_REMOTO, RIF_REGOLA_DESK, COD_BU_TERRTRL, COD_TIP_GESTR_GRM, COD_ATECO, COD_TIP_GESTR_INDUSTRY, COD_RAE, COD_BU, COD_SAE, COD_GRM, COD_SESSO, COD_UTENZA_GRM, COD_CAPO_INDUSTRY, COD_NDG_PREVLNT, COD_ABI_SNDG_NDG_PREV, COD_SNDG_NDG_PREV, FLG_RESIDENTE, COD_RILVNZ_ARTCL_136_TUB, COD_RILVNZ_ARTCL_53_TUB, COD_RILVNZ_CONSOB, COD_RILVNZ_IAS_24, COD_NDG_NO_PUSP, COD_TIP_GESTN, FLG_CAPO_FILR, FLG_APPRTNZ_FILR, COD_SAG, MACRO_CLUSTER_RATING, CLUSTER_RATING, CLASSE_UNICA_RATING, PD_MEDIA, PROV_RATING, COD_COLORE_CLASSE_CRA, COD_CLASSE_RATING_PIU_CRA, COD_CDN, SEGMENTO_REGOLAMENTARE, SEGMENTO_COMPORTAMENTALE, FLG_CONDIVISO, DATA_VA, DATA_INS, PERIODO_RIF, num_competenza,
       CAST(row_number() OVER (ORDER BY NDG ASC NULLS FIRST, BANCA ASC NULLS FIRST, PERIODO_RIF ASC NULLS FIRST, INTESTAZIONE ASC NULLS FIRST, CODICE_FISCALE ASC NULLS FIRST, COD_TIP_NDG ASC NULLS FIRST, COD_PIVA ASC NULLS FIRST, COD_STATO_NDG ASC NULLS FIRST, COD_SPECIE_GIURIDICA ASC NULLS FIRST, COD_UO_CAPOFILA ASC NULLS FIRST, DATA_NASC_COST ASC NULLS FIRST, COD_COMUNE_NASCITA ASC NULLS FIRST, COD_PROVNC_NASCT_COST ASC NULLS FIRST, COD_CAP_RESIDENZA ASC NULLS FIRST, DES_COMUNE_RESIDENZA ASC NULLS FIRST, COD_PROVINCIA_RESIDENZA ASC NULLS FIRST, COD_SOTTOSEGMENTO_ECONOMICO ASC NULLS FIRST, COD_SOTTOSEGMENTO_COMMERCIALE ASC NULLS FIRST, COD_CLI_NOPROFIT ASC NULLS FIRST, COD_SEGMENTO_ECONOMICO ASC NULLS FIRST, COD_PTF_CDG ASC NULLS FIRST, COD_PTF_SPECCHIO ASC NULLS FIRST, COD_UTENZA_MODULO ASC NULLS FIRST, COD_SEGM_CDG ASC NULLS FIRST, COD_DESK_CLIENTE ASC NULLS FIRST, CLASSE_SOA_UO_PTF ASC NULLS FIRST, COD_MODULO_CDG ASC NULLS FIRST, COD_GESTORE_REMOTO ASC NULLS FIRST, RIF_REGOLA_DESK ASC NULLS FIRST, COD_BU_TERRTRL ASC NULLS FIRST, COD_TIP_GESTR_GRM ASC NULLS FIRST, COD_ATECO ASC NULLS FIRST, COD_TIP_GESTR_INDUSTRY ASC NULLS FIRST, COD_RAE ASC NULLS FIRST, COD_BU ASC NULLS FIRST, COD_SAE ASC NULLS FIRST, COD_GRM ASC NULLS FIRST, COD_SESSO ASC NULLS FIRST, COD_UTENZA_GRM ASC NULLS FIRST, COD_CAPO_INDUSTRY ASC NULLS FIRST, COD_NDG_PREVLNT ASC NULLS FIRST, COD_ABI_SNDG_NDG_PREV ASC NULLS FIRST, COD_SNDG_NDG_PREV ASC NULLS FIRST, FLG_RESIDENTE ASC NULLS FIRST, COD_RILVNZ_ARTCL_136_TUB ASC NULLS FIRST, COD_RILVNZ_ARTCL_53_TUB ASC NULLS FIRST, COD_RILVNZ_CONSOB ASC NULLS FIRST, COD_RILVNZ_IAS_24 ASC NULLS FIRST, COD_NDG_NO_PUSP ASC NULLS FIRST, COD_TIP_GESTN ASC NULLS FIRST, FLG_CAPO_FILR ASC NULLS FIRST, FLG_APPRTNZ_FILR ASC NULLS FIRST, COD_SAG ASC NULLS FIRST, MACRO_CLUSTER_RATING ASC NULLS FIRST, CLUSTER_RATING ASC NULLS FIRST, CLASSE_UNICA_RATING ASC NULLS FIRST, PD_MEDIA ASC NULLS FIRST, PROV_RATING ASC NULLS FIRST, COD_COLORE_CLASSE_CRA ASC NULLS FIRST, COD_CLASSE_RATING_PIU_CRA ASC NULLS FIRST, COD_CDN ASC NULLS FIRST, SEGMENTO_REGOLAMENTARE ASC NULLS FIRST, SEGMENTO_COMPORTAMENTALE ASC NULLS FIRST, FLG_CONDIVISO ASC NULLS FIRST, DATA_VA ASC NULLS FIRST, DATA_INS ASC NULLS FIRST, num_competenza ASC NULLS FIRST) AS BIGINT) AS ROW_N,
       CAST(NULL AS VARCHAR) AS COD_ID_UTENTE_RETT,
       (SELECT idFile FROM req) AS COD_ID_FILE_RETT,
       (SELECT processId FROM req) AS ID_PROCESSO
FROM sel
