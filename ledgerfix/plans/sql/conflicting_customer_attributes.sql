-- Customer attribute codes stored with more than one value for one customer.
WITH per_value AS (
  SELECT BANCA, NDG, COD_ATTRIBUTO, VALORE_ATTRIBUTO, count(*) AS n FROM reaatn GROUP BY ALL
)
SELECT BANCA, NDG, COD_ATTRIBUTO, CAST(sum(n) AS BIGINT) AS rows, count(*) AS "values"
FROM per_value GROUP BY BANCA, NDG, COD_ATTRIBUTO HAVING count(*) > 1
