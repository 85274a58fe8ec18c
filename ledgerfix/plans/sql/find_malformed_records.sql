-- Malformed records of every requested file, once per layout of the file.
WITH layouts AS (
  SELECT DISTINCT idFile, CASE tabella WHEN 'REAGDG' THEN 'customer' WHEN 'REAATN' THEN 'customer' WHEN 'READDR' THEN 'account' WHEN 'REAATR' THEN 'account' WHEN 'READVC' THEN 'measure' END AS layout
  FROM semaforo
), recs AS (
  SELECT r.idFile, r.RecInput, r.DatiOut, l.layout
  FROM reaex6 r JOIN layouts l ON r.idFile = l.idFile
  WHERE l.layout IS NOT NULL
), reasons AS (
  SELECT idFile, RecInput, DatiOut, layout,
    CASE layout
      WHEN 'customer' THEN (CASE WHEN RecInput IS NULL THEN 'null record' WHEN NOT regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN 'month field is not an integer' END)
      WHEN 'account' THEN (CASE WHEN RecInput IS NULL THEN 'null record' WHEN NOT regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN 'month field is not an integer' END)
      WHEN 'measure' THEN (CASE WHEN RecInput IS NULL THEN 'null record'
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
    END)
    END AS reason
  FROM recs
)
SELECT * FROM reasons WHERE reason IS NOT NULL
