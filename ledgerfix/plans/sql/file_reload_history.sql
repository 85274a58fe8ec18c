-- Every load request of each file and table in order, with its latest run and
-- whether its rows are the ones the target keeps (last request with an OK run).
WITH reqs AS (
  SELECT DISTINCT ON (id) id, idFile, tabella, processId, ts_richiesta FROM semaforo ORDER BY id
), latest AS (
  SELECT semaforo_id AS id, max(run_id) AS last_run_id, arg_max(status, run_id) AS last_status
  FROM subprocess_log GROUP BY semaforo_id
), j AS (
  SELECT r.*, l.last_run_id, l.last_status FROM reqs r LEFT JOIN latest l ON l.id = r.id
)
SELECT idFile, tabella, id, processId, ts_richiesta,
       CAST(row_number() OVER (PARTITION BY idFile, tabella ORDER BY id) AS INTEGER) AS load_number,
       lead(id) OVER (PARTITION BY idFile, tabella ORDER BY id) AS reloaded_by,
       last_run_id, last_status,
       coalesce(id = max(CASE WHEN last_status = 'OK' THEN id END) OVER (PARTITION BY idFile, tabella), false)
         AS kept_in_target
FROM j
