-- Decoded keys of every record of every account-layout file.
SELECT idFile,
       substring(RecInput, 3, 5) AS BANCA,
       substring(RecInput, 8, 5) AS COD_UO,
       substring(RecInput, 13, 24) AS NUM_PARTITA,
       CASE WHEN regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 37, 6) AS INTEGER) END AS PERIODO_RIF
FROM reaex6
WHERE idFile IN (SELECT idFile FROM semaforo WHERE tabella IN ('READDR', 'REAATR'))
