-- Source rows each file's extract returns, for customers, accounts and measures,
-- with last month taken before the most recent request's date. The accounts
-- entity is configured with the predicate COD_STATO_KTO <> 'S005'.
WITH files AS (
  SELECT DISTINCT idFile, tabella FROM semaforo WHERE tabella IN ('REAGDG', 'READDR', 'READVC')
), ck AS (SELECT DISTINCT idFile, substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 16) AS NDG, CASE WHEN regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 24, 6) AS INTEGER) END AS PERIODO_RIF FROM reaex6
     WHERE idFile IN (SELECT idFile FROM semaforo WHERE tabella = 'REAGDG')),
ak AS (SELECT DISTINCT idFile, substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 5) AS COD_UO, substring(RecInput, 13, 24) AS NUM_PARTITA, CASE WHEN regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 37, 6) AS INTEGER) END AS PERIODO_RIF FROM reaex6
     WHERE idFile IN (SELECT idFile FROM semaforo WHERE tabella = 'READDR')),
typed AS (
  SELECT idFile,
         CASE WHEN regexp_full_match(substring(RecInput, 3, 5), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 3, 5) AS INTEGER) END AS BANCA,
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
         CASE WHEN regexp_full_match(CASE WHEN contains(DatiOut, 'VALORE=') THEN regexp_extract(DatiOut, 'VALORE=([0-9_.+\-]*)', 1) END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN contains(DatiOut, 'VALORE=') THEN regexp_extract(DatiOut, 'VALORE=([0-9_.+\-]*)', 1) END AS DECIMAL(24,6)) END AS VALORE
  FROM reaex6
  WHERE idFile IN (SELECT idFile FROM semaforo WHERE tabella = 'READVC')
    AND (CASE WHEN RecInput IS NULL THEN 'null record'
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
    END) IS NULL
),
counts AS (
  SELECT k.idFile, 'REAGDG' AS tabella, count(*) AS n
  FROM reagdg s JOIN ck k ON s.BANCA = k.BANCA AND s.NDG = k.NDG AND s.PERIODO_RIF = k.PERIODO_RIF WHERE k.PERIODO_RIF = CAST(strftime(CAST((SELECT max(ts_richiesta) FROM semaforo) AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) GROUP BY ALL
  UNION ALL
  SELECT k.idFile, 'READDR', count(*)
  FROM readdr s JOIN ak k ON s.BANCA = k.BANCA AND s.COD_UO = k.COD_UO AND s.NUM_PARTITA = k.NUM_PARTITA AND s.PERIODO_RIF = k.PERIODO_RIF
  WHERE k.PERIODO_RIF = CAST(strftime(CAST((SELECT max(ts_richiesta) FROM semaforo) AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AND s.COD_STATO_KTO <> 'S005' GROUP BY ALL
  UNION ALL
  SELECT c.idFile, 'READVC', count(*)
  FROM readvc m JOIN (SELECT DISTINCT idFile, BANCA, COD_UO, NUM_PARTITA, PTF_SPECCHIO, PROVN, COD_PRODOTTO,
        TIPO_OPERAZIONE, CANALE, PRODOTTO_COMM, PORTAFOGLIO, DESK_RENDICONTATIVO, CODICE FROM typed) c ON (CASE WHEN regexp_full_match(m.BANCA, '[+-]?[0-9]+') THEN TRY_CAST(m.BANCA AS INTEGER) END) = c.BANCA AND m.COD_UO = c.COD_UO AND m.NUM_PARTITA = c.NUM_PARTITA AND m.COD_PRODOTTO = c.COD_PRODOTTO AND m.TIPO_OPERAZIONE = c.TIPO_OPERAZIONE AND m.CANALE = c.CANALE AND m.PRODOTTO_COMM = c.PRODOTTO_COMM AND m.PORTAFOGLIO = c.PORTAFOGLIO AND m.DESK_RENDICONTATIVO = c.DESK_RENDICONTATIVO AND m.PTF_SPECCHIO = c.PTF_SPECCHIO AND m.COD_DATO = c.CODICE AND m.COD_PROVN_DATI_RED = c.PROVN
  GROUP BY ALL
)
SELECT f.idFile, f.tabella, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM files f LEFT JOIN counts c ON c.idFile = f.idFile AND c.tabella = f.tabella
