-- Requests made more than two days before the latest request time of any
-- request with a smaller id.
WITH reqs AS (
  SELECT DISTINCT ON (id) id, tabella, idFile, ts_richiesta FROM semaforo ORDER BY id
), b AS (
  SELECT *, max(ts_richiesta) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM reqs
)
SELECT *, CAST((epoch(latest_before) - epoch(ts_richiesta)) / 3600.0 AS DOUBLE) AS hours_behind
FROM b WHERE (epoch(latest_before) - epoch(ts_richiesta)) / 3600.0 > 48
