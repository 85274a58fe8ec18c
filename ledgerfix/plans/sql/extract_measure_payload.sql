-- The eleven payload values of every record of every measure file.
SELECT idFile, RecInput,
       CASE WHEN contains(DatiOut, 'PERIODO=') THEN regexp_extract(DatiOut, 'PERIODO=([A-Za-z0-9_.+\-]*)', 1) END AS PERIODO,
       CASE WHEN contains(DatiOut, 'PTF_SPECCHIO=') THEN regexp_extract(DatiOut, 'PTF_SPECCHIO=([A-Za-z0-9_.+\-€]*)', 1) END AS PTF_SPECCHIO,
       CASE WHEN contains(DatiOut, 'PROVN=') THEN regexp_extract(DatiOut, 'PROVN=([A-Za-z0-9_.+\-]*)', 1) END AS PROVN,
       CASE WHEN contains(DatiOut, 'COD_PRODOTTO=') THEN regexp_extract(DatiOut, 'COD_PRODOTTO=([A-Za-z0-9_.+\-]*)', 1) END AS COD_PRODOTTO,
       CASE WHEN contains(DatiOut, 'TIPO_OPERAZIONE=') THEN regexp_extract(DatiOut, 'TIPO_OPERAZIONE=([A-Za-z0-9_.+\-]*)', 1) END AS TIPO_OPERAZIONE,
       CASE WHEN contains(DatiOut, 'CANALE=') THEN regexp_extract(DatiOut, 'CANALE=([A-Za-z0-9_.+\-]*)', 1) END AS CANALE,
       CASE WHEN contains(DatiOut, 'PRODOTTO_COMM=') THEN regexp_extract(DatiOut, 'PRODOTTO_COMM=([A-Za-z0-9_.+\-]*)', 1) END AS PRODOTTO_COMM,
       CASE WHEN contains(DatiOut, 'PORTAFOGLIO=') THEN regexp_extract(DatiOut, 'PORTAFOGLIO=([A-Za-z0-9_.+\-]*)', 1) END AS PORTAFOGLIO,
       CASE WHEN contains(DatiOut, 'DESK_RENDICONTATIVO=') THEN regexp_extract(DatiOut, 'DESK_RENDICONTATIVO=([A-Za-z0-9_.+\-]*)', 1) END AS DESK_RENDICONTATIVO,
       CASE WHEN contains(DatiOut, 'CODICE=') THEN regexp_extract(DatiOut, 'CODICE=([A-Za-z0-9_.+\-]*)', 1) END AS CODICE,
       CASE WHEN contains(DatiOut, 'VALORE=') THEN regexp_extract(DatiOut, 'VALORE=([0-9_.+\-]*)', 1) END AS VALORE
FROM reaex6
WHERE idFile IN (SELECT idFile FROM semaforo WHERE tabella = 'READVC')
