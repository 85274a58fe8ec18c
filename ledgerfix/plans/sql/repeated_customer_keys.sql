-- Customer keys listed by two or more records of the same file.
WITH k AS (
  SELECT idFile, substring(RecInput, 3, 5) AS BANCA, substring(RecInput, 8, 16) AS NDG, CASE WHEN regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 24, 6) AS INTEGER) END AS PERIODO_RIF FROM reaex6
  WHERE idFile IN (SELECT idFile FROM semaforo WHERE tabella IN ('REAGDG', 'REAATN'))
)
SELECT idFile, BANCA, NDG, PERIODO_RIF, count(*) AS n
FROM k WHERE BANCA IS NOT NULL AND NDG IS NOT NULL AND PERIODO_RIF IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
