-- Decoded keys of every record of every measure-layout file.
SELECT idFile,
       CASE WHEN regexp_full_match(substring(RecInput, 3, 5), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 3, 5) AS INTEGER) END AS BANCA,
       substring(RecInput, 8, 5) AS COD_UO,
       substring(RecInput, 13, 24) AS NUM_PARTITA
FROM reaex6
WHERE idFile IN (SELECT idFile FROM semaforo WHERE tabella IN ('READVC'))
