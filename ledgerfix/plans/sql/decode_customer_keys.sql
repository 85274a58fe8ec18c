-- Decoded keys of every record of every customer-layout file.
SELECT idFile,
       substring(RecInput, 3, 5) AS BANCA,
       substring(RecInput, 8, 16) AS NDG,
       CASE WHEN regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 24, 6) AS INTEGER) END AS PERIODO_RIF
FROM reaex6
WHERE idFile IN (SELECT idFile FROM semaforo WHERE tabella IN ('REAGDG', 'REAATN'))
