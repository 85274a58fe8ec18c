-- Customer keys stored more than once in a month: rows, exact copies, load dates.
WITH per_row AS (
  SELECT *, count(*) AS n FROM reagdg GROUP BY ALL
)
SELECT BANCA, NDG, PERIODO_RIF, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_copies,
       count(DISTINCT DATA_INS) AS load_dates, max(DATA_INS) AS last_load
FROM per_row GROUP BY BANCA, NDG, PERIODO_RIF
HAVING sum(n) > 1
