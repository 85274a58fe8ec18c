-- Runs, finished runs and their durations per table and status.
SELECT tabella, status, count(*) AS runs, count(ts_fine) AS finished,
       CAST(sum(epoch(ts_fine) - epoch(ts_inizio)) AS DOUBLE) AS total_seconds,
       CAST(max(epoch(ts_fine) - epoch(ts_inizio)) AS DOUBLE) AS max_seconds
FROM subprocess_log GROUP BY ALL
