-- Requests to run again as of the latest moment recorded in the tables.
WITH reqs AS (
  SELECT DISTINCT ON (id) id, tabella, idFile, processId FROM semaforo ORDER BY id
), last AS (
  SELECT semaforo_id, arg_max(run_id, run_id) AS run_id, arg_max(status, run_id) AS status,
         arg_max(ts_inizio, run_id) AS ts_inizio
  FROM subprocess_log GROUP BY semaforo_id
), j AS (
  SELECT q.*, l.run_id AS last_run_id,
    CASE WHEN l.run_id IS NULL THEN 'NEW'
         WHEN l.status = 'KO' THEN 'FAILED'
         WHEN l.status = 'RUNNING' AND l.ts_inizio < (SELECT greatest(
      (SELECT max(ts_richiesta) FROM semaforo),
      coalesce((SELECT max(ts_inizio) FROM subprocess_log), TIMESTAMP '1900-01-01'),
      coalesce((SELECT max(ts_fine) FROM subprocess_log), TIMESTAMP '1900-01-01'))) - INTERVAL 6 HOUR THEN 'STALE'
    END AS reason
  FROM reqs q LEFT JOIN last l ON l.semaforo_id = q.id
)
SELECT * FROM j WHERE reason IS NOT NULL
