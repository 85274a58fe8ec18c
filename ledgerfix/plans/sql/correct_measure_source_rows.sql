-- Source measure rows named by the most recent READVC request's file (which must
-- pass validation), accruing to the month before the request.
WITH req AS (
  SELECT idFile, processId, CAST(strftime(CAST(ts_richiesta AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
  FROM semaforo WHERE tabella = 'READVC' ORDER BY id DESC LIMIT 1
), recs AS (
  SELECT idFile, RecInput, DatiOut FROM reaex6 WHERE idFile = (SELECT idFile FROM req)
), prof AS (
  SELECT count(*) FILTER (WHERE (CASE WHEN RecInput IS NULL THEN 'null record'
    WHEN NOT regexp_full_match(substring(RecInput, 3, 5), '[+-]?[0-9]+') THEN 'bank is not an integer'
    WHEN DatiOut IS NULL THEN 'null payload'
    WHEN NOT contains(DatiOut, 'PERIODO=') THEN 'payload lacks PERIODO='
    WHEN NOT contains(DatiOut, 'PTF_SPECCHIO=') THEN 'payload lacks PTF_SPECCHIO='
    WHEN NOT contains(DatiOut, 'PROVN=') THEN 'payload lacks PROVN='
    WHEN NOT contains(DatiOut, 'COD_PRODOTTO=') THEN 'payload lacks COD_PRODOTTO='
    WHEN NOT contains(DatiOut, 'TIPO_OPERAZIONE=') THEN 'payload lacks TIPO_OPERAZIONE='
    WHEN NOT contains(DatiOut, 'CANALE=') THEN 'payload lacks CANALE='
    WHEN NOT contains(DatiOut, 'PRODOTTO_COMM=') THEN 'payload lacks PRODOTTO_COMM='
    WHEN NOT contains(DatiOut, 'PORTAFOGLIO=') THEN 'payload lacks PORTAFOGLIO='
    WHEN NOT contains(DatiOut, 'DESK_RENDICONTATIVO=') THEN 'payload lacks DESK_RENDICONTATIVO='
    WHEN NOT contains(DatiOut, 'CODICE=') THEN 'payload lacks CODICE='
    WHEN NOT contains(DatiOut, 'VALORE=') THEN 'payload lacks VALORE='
    WHEN NOT regexp_full_match(CASE WHEN contains(DatiOut, 'PERIODO=') THEN regexp_extract(DatiOut, 'PERIODO=([A-Za-z0-9_.+\-]*)', 1) END, '[+-]?[0-9]+') THEN 'PERIODO is not an integer'
    WHEN (CASE WHEN contains(DatiOut, 'VALORE=') THEN regexp_extract(DatiOut, 'VALORE=([0-9_.+\-]*)', 1) END) = '' THEN 'VALORE is empty'
    WHEN contains(CASE WHEN contains(DatiOut, 'VALORE=') THEN regexp_extract(DatiOut, 'VALORE=([0-9_.+\-]*)', 1) END, '_') THEN 'VALORE contains ''_'''
    WHEN NOT regexp_full_match(CASE WHEN contains(DatiOut, 'VALORE=') THEN regexp_extract(DatiOut, 'VALORE=([0-9_.+\-]*)', 1) END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'VALORE is not a decimal number'
    END) IS NOT NULL) AS bad FROM recs
), corr AS (
  SELECT CASE WHEN regexp_full_match(substring(RecInput, 3, 5), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 3, 5) AS INTEGER) END AS BANCA,
         substring(RecInput, 8, 5) AS COD_UO,
         substring(RecInput, 13, 24) AS NUM_PARTITA,
         CASE WHEN regexp_full_match(CASE WHEN contains(DatiOut, 'PERIODO=') THEN regexp_extract(DatiOut, 'PERIODO=([A-Za-z0-9_.+\-]*)', 1) END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN contains(DatiOut, 'PERIODO=') THEN regexp_extract(DatiOut, 'PERIODO=([A-Za-z0-9_.+\-]*)', 1) END AS INTEGER) END AS PERIODO_RIF,
         CASE WHEN contains(DatiOut, 'PTF_SPECCHIO=') THEN regexp_extract(DatiOut, 'PTF_SPECCHIO=([A-Za-z0-9_.+\-€]*)', 1) END AS PTF_SPECCHIO,
         CASE WHEN contains(DatiOut, 'PROVN=') THEN regexp_extract(DatiOut, 'PROVN=([A-Za-z0-9_.+\-]*)', 1) END AS PROVN,
         CASE WHEN contains(DatiOut, 'COD_PRODOTTO=') THEN regexp_extract(DatiOut, 'COD_PRODOTTO=([A-Za-z0-9_.+\-]*)', 1) END AS COD_PRODOTTO,
         CASE WHEN contains(DatiOut, 'TIPO_OPERAZIONE=') THEN regexp_extract(DatiOut, 'TIPO_OPERAZIONE=([A-Za-z0-9_.+\-]*)', 1) END AS TIPO_OPERAZIONE,
         CASE WHEN contains(DatiOut, 'CANALE=') THEN regexp_extract(DatiOut, 'CANALE=([A-Za-z0-9_.+\-]*)', 1) END AS CANALE,
         CASE WHEN contains(DatiOut, 'PRODOTTO_COMM=') THEN regexp_extract(DatiOut, 'PRODOTTO_COMM=([A-Za-z0-9_.+\-]*)', 1) END AS PRODOTTO_COMM,
         CASE WHEN contains(DatiOut, 'PORTAFOGLIO=') THEN regexp_extract(DatiOut, 'PORTAFOGLIO=([A-Za-z0-9_.+\-]*)', 1) END AS PORTAFOGLIO,
         CASE WHEN contains(DatiOut, 'DESK_RENDICONTATIVO=') THEN regexp_extract(DatiOut, 'DESK_RENDICONTATIVO=([A-Za-z0-9_.+\-]*)', 1) END AS DESK_RENDICONTATIVO,
         CASE WHEN contains(DatiOut, 'CODICE=') THEN regexp_extract(DatiOut, 'CODICE=([A-Za-z0-9_.+\-]*)', 1) END AS CODICE,
         CASE WHEN regexp_full_match(CASE WHEN contains(DatiOut, 'VALORE=') THEN regexp_extract(DatiOut, 'VALORE=([0-9_.+\-]*)', 1) END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN contains(DatiOut, 'VALORE=') THEN regexp_extract(DatiOut, 'VALORE=([0-9_.+\-]*)', 1) END AS DECIMAL(24,6)) END AS VALORE FROM recs WHERE (SELECT bad FROM prof) = 0
), sel AS (
  SELECT m.BANCA, m.COD_UO, m.NUM_PARTITA, m.COD_PRODOTTO, m.TIPO_OPERAZIONE, m.CANALE, m.PRODOTTO_COMM, m.PORTAFOGLIO, m.DESK_RENDICONTATIVO, m.PTF_SPECCHIO, m.COD_DATO, m.COD_PROVN_DATI_RED, m.VALORE_P01, m.VALORE_P02, m.VALORE_P03, m.VALORE_P04, m.VALORE_P05, m.VALORE_P06, m.VALORE_P07, m.VALORE_P08, m.VALORE_P09, m.VALORE_P10, m.VALORE_P11, m.VALORE_P12, m.VALORE_P13, m.VALORE_P14, m.VALORE_P15, m.VALORE_P16, m.VALORE_P17, m.VALORE_P18, m.VALORE_P19, m.VALORE_P20, m.VALORE_P21, m.VALORE_P22, m.VALORE_P23, m.VALORE_P24, m.VALORE_P25, m.VALORE_P26, m.VALORE_P27, m.VALORE_P28, m.VALORE_P29, m.VALORE_P30, m.VALORE_P31, m.VALORE_P32, m.VALORE_P33, m.VALORE_P34, m.VALORE_P35, m.VALORE_P36, (SELECT ref FROM req) AS num_competenza, m.DATA_VA
  FROM readvc m WHERE EXISTS (SELECT 1 FROM corr c WHERE (CASE WHEN regexp_full_match(m.BANCA, '[+-]?[0-9]+') THEN TRY_CAST(m.BANCA AS INTEGER) END) = c.BANCA AND m.COD_UO = c.COD_UO AND m.NUM_PARTITA = c.NUM_PARTITA AND m.COD_PRODOTTO = c.COD_PRODOTTO AND m.TIPO_OPERAZIONE = c.TIPO_OPERAZIONE AND m.CANALE = c.CANALE AND m.PRODOTTO_COMM = c.PRODOTTO_COMM AND m.PORTAFOGLIO = c.PORTAFOGLIO AND m.DESK_RENDICONTATIVO = c.DESK_RENDICONTATIVO AND m.PTF_SPECCHIO = c.PTF_SPECCHIO AND m.COD_DATO = c.CODICE AND m.COD_PROVN_DATI_RED = c.PROVN)
)
SELECT BANCA, COD_UO, NUM_PARTITA, COD_PRODOTTO, TIPO_OPERAZIONE, CANALE, PRODOTTO_COMM, PORTAFOGLIO, DESK_RENDICONTATIVO, PTF_SPECCHIO, COD_DATO, COD_PROVN_DATI_RED, VALORE_P01, VALORE_P02, VALORE_P03, VALORE_P04, VALORE_P05, VALORE_P06, VALORE_P07, VALORE_P08, VALORE_P09, VALORE_P10, VALORE_P11, VALORE_P12, VALORE_P13, VALORE_P14, VALORE_P15, VALORE_P16, VALORE_P17, VALORE_P18, VALORE_P19, VALORE_P20, VALORE_P21, VALORE_P22, VALORE_P23, VALORE_P24, VALORE_P25, VALORE_P26, VALORE_P27, VALORE_P28, VALORE_P29, VALORE_P30, VALORE_P31, VALORE_P32, VALORE_P33, VALORE_P34, VALORE_P35, VALORE_P36, num_competenza,
       CAST(row_number() OVER (ORDER BY BANCA ASC NULLS FIRST, COD_UO ASC NULLS FIRST, NUM_PARTITA ASC NULLS FIRST, COD_PRODOTTO ASC NULLS FIRST, TIPO_OPERAZIONE ASC NULLS FIRST, CANALE ASC NULLS FIRST, PRODOTTO_COMM ASC NULLS FIRST, PORTAFOGLIO ASC NULLS FIRST, DESK_RENDICONTATIVO ASC NULLS FIRST, PTF_SPECCHIO ASC NULLS FIRST, COD_DATO ASC NULLS FIRST, COD_PROVN_DATI_RED ASC NULLS FIRST, VALORE_P01 ASC NULLS FIRST, VALORE_P02 ASC NULLS FIRST, VALORE_P03 ASC NULLS FIRST, VALORE_P04 ASC NULLS FIRST, VALORE_P05 ASC NULLS FIRST, VALORE_P06 ASC NULLS FIRST, VALORE_P07 ASC NULLS FIRST, VALORE_P08 ASC NULLS FIRST, VALORE_P09 ASC NULLS FIRST, VALORE_P10 ASC NULLS FIRST, VALORE_P11 ASC NULLS FIRST, VALORE_P12 ASC NULLS FIRST, VALORE_P13 ASC NULLS FIRST, VALORE_P14 ASC NULLS FIRST, VALORE_P15 ASC NULLS FIRST, VALORE_P16 ASC NULLS FIRST, VALORE_P17 ASC NULLS FIRST, VALORE_P18 ASC NULLS FIRST, VALORE_P19 ASC NULLS FIRST, VALORE_P20 ASC NULLS FIRST, VALORE_P21 ASC NULLS FIRST, VALORE_P22 ASC NULLS FIRST, VALORE_P23 ASC NULLS FIRST, VALORE_P24 ASC NULLS FIRST, VALORE_P25 ASC NULLS FIRST, VALORE_P26 ASC NULLS FIRST, VALORE_P27 ASC NULLS FIRST, VALORE_P28 ASC NULLS FIRST, VALORE_P29 ASC NULLS FIRST, VALORE_P30 ASC NULLS FIRST, VALORE_P31 ASC NULLS FIRST, VALORE_P32 ASC NULLS FIRST, VALORE_P33 ASC NULLS FIRST, VALORE_P34 ASC NULLS FIRST, VALORE_P35 ASC NULLS FIRST, VALORE_P36 ASC NULLS FIRST, num_competenza ASC NULLS FIRST, DATA_VA ASC NULLS FIRST) AS BIGINT) AS ROW_N,
       DATA_VA,
       CAST(NULL AS VARCHAR) AS COD_ID_UTENTE_RETT,
       (SELECT idFile FROM req) AS COD_ID_FILE_RETT,
       (SELECT processId FROM req) AS ID_PROCESSO
FROM sel
