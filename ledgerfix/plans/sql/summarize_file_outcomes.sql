-- Record counts and load status of every request, without loading.
WITH reqs AS (
  SELECT DISTINCT ON (id) id, idFile, tabella, CASE tabella WHEN 'REAGDG' THEN 'customer' WHEN 'REAATN' THEN 'customer' WHEN 'READDR' THEN 'account' WHEN 'REAATR' THEN 'account' WHEN 'READVC' THEN 'measure' END AS layout,
         CAST(strftime(CAST(ts_richiesta AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
  FROM semaforo ORDER BY id
), recs AS (
  SELECT q.id, q.idFile, q.tabella, q.layout, q.ref, r.RecInput, r.DatiOut
  FROM reqs q JOIN reaex6 r ON r.idFile = q.idFile
), flagged AS (
  SELECT id,
    CASE layout
      WHEN 'customer' THEN (CASE WHEN RecInput IS NULL THEN 'null record' WHEN NOT regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN 'month field is not an integer' END)
      WHEN 'account' THEN (CASE WHEN RecInput IS NULL THEN 'null record' WHEN NOT regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN 'month field is not an integer' END)
      WHEN 'measure' THEN (CASE WHEN RecInput IS NULL THEN 'null record'
    WHEN NOT regexp_full_match(substring(RecInput, 3, 5), '[+-]?[0-9]+') THEN 'bank is not an integer'
    WHEN DatiOut IS NULL THEN 'null payload'
    WHEN NOT contains(DatiOut, 'PERIODO=') THEN 'payload lacks PERIODO='
    WHEN NOT contains(DatiOut, 'PTF_SPECCHIO=') THEN 'payload lacks PTF_SPECCHIO='
    WHEN NOT contains(DatiOut, 'PROVN=') THEN 'payload lacks PROVN='
    WHEN NOT contains(DatiOut, 'COD_PRODOTTO=') THEN 'payload lacks COD_PRODOTTO='
    WHEN NOT contains(DatiOut, 'TIPO_OPERAZIONE=') THEN 'payload lacks TIPO_OPERAZIONE='
    WHEN NOT contains(DatiOut, 'CANALE=') THEN 'payload lacks CANALE='
    WHEN NOT contains(DatiOut, 'PRODOTTO_COMM=') THEN 'payload lacks PRODOTTO_COMM='
    WHEN NOT contains(DatiOut, 'PORTAFOGLIO=') THEN 'payload lacks PORTAFOGLIO='
    WHEN NOT contains(DatiOut, 'DESK_RENDICONTATIVO=') THEN 'payload lacks DESK_RENDICONTATIVO='
    WHEN NOT contains(DatiOut, 'CODICE=') THEN 'payload lacks CODICE='
    WHEN NOT contains(DatiOut, 'VALORE=') THEN 'payload lacks VALORE='
    WHEN NOT regexp_full_match(CASE WHEN contains(DatiOut, 'PERIODO=') THEN regexp_extract(DatiOut, 'PERIODO=([A-Za-z0-9_.+\-]*)', 1) END, '[+-]?[0-9]+') THEN 'PERIODO is not an integer'
    WHEN (CASE WHEN contains(DatiOut, 'VALORE=') THEN regexp_extract(DatiOut, 'VALORE=([0-9_.+\-]*)', 1) END) = '' THEN 'VALORE is empty'
    WHEN contains(CASE WHEN contains(DatiOut, 'VALORE=') THEN regexp_extract(DatiOut, 'VALORE=([0-9_.+\-]*)', 1) END, '_') THEN 'VALORE contains ''_'''
    WHEN NOT regexp_full_match(CASE WHEN contains(DatiOut, 'VALORE=') THEN regexp_extract(DatiOut, 'VALORE=([0-9_.+\-]*)', 1) END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'VALORE is not a decimal number'
    END)
    END IS NOT NULL AS bad,
    CASE layout
      WHEN 'customer' THEN CASE WHEN regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 24, 6) AS INTEGER) END = ref
      WHEN 'account' THEN CASE WHEN regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 37, 6) AS INTEGER) END = ref
      WHEN 'measure' THEN TRUE
    END AS elig
  FROM recs
), agg AS (
  SELECT id, count(*) AS n_records, count(*) FILTER (WHERE bad) AS n_malformed,
         count(*) FILTER (WHERE elig) AS n_eligible
  FROM flagged GROUP BY id
)
SELECT q.id, q.idFile, q.tabella,
       CAST(coalesce(a.n_records, 0) AS BIGINT) AS n_records,
       CAST(coalesce(a.n_malformed, 0) AS BIGINT) AS n_malformed,
       CAST(coalesce(a.n_eligible, 0) AS BIGINT) AS n_eligible,
       CASE WHEN coalesce(a.n_malformed, 0) > 0 THEN 'KO'
            WHEN coalesce(a.n_eligible, 0) = 0 THEN 'OK - NO DATA TO PROCESS'
            ELSE 'OK' END AS status
FROM reqs q LEFT JOIN agg a ON a.id = q.id
