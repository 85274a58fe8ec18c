-- Final stream output when requests arrive in one batch (none is late): distinct
-- requests per table and hour of request time.
SELECT tabella, date_trunc('hour', ts_richiesta) AS window_start, count(DISTINCT id) AS requests
FROM semaforo GROUP BY ALL
