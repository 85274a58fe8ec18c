-- How far back valid measure corrections accrue.
WITH bad AS (
  SELECT idFile FROM reaex6
  WHERE idFile IN (SELECT idFile FROM semaforo WHERE tabella = 'READVC')
  GROUP BY idFile
  HAVING count(*) FILTER (WHERE (CASE WHEN RecInput IS NULL THEN 'null record'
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
    END) IS NOT NULL) = 0
), typed AS (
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
  FROM reaex6 WHERE idFile IN (SELECT idFile FROM bad)
), valid AS (
  SELECT *, CASE WHEN starts_with(TIPO_OPERAZIONE, '__') THEN CASE WHEN regexp_full_match(replace(TIPO_OPERAZIONE, '__', '20'), '[+-]?[0-9]+') THEN TRY_CAST(replace(TIPO_OPERAZIONE, '__', '20') AS INTEGER) END ELSE PERIODO_RIF END AS PERIODO_COMP FROM typed
)
SELECT PERIODO_RIF, CAST(((PERIODO_RIF) // 100 * 12 + (PERIODO_RIF) % 100) - ((PERIODO_COMP) // 100 * 12 + (PERIODO_COMP) % 100) AS INTEGER) AS months_back,
       count(*) AS n, CAST(sum(VALORE) AS DECIMAL(38,6)) AS total
FROM valid WHERE PERIODO_COMP IS NOT NULL AND PERIODO_COMP < PERIODO_RIF
GROUP BY ALL
