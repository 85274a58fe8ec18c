-- Outcome of every request when the whole queue is processed: its status and
-- the rows its job selects (the accounts entity is configured with the
-- predicate COD_STATO_KTO <> 'S005').
WITH reqs AS (
  SELECT DISTINCT ON (id) id, tabella, idFile, processId, CASE tabella WHEN 'REAGDG' THEN 'customer' WHEN 'REAATN' THEN 'customer' WHEN 'READDR' THEN 'account' WHEN 'REAATR' THEN 'account' WHEN 'READVC' THEN 'measure' END AS layout,
         CAST(strftime(CAST(ts_richiesta AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS ref
  FROM semaforo ORDER BY id
), flagged AS (
  SELECT q.id,
    CASE q.layout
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
    CASE q.layout
      WHEN 'customer' THEN CASE WHEN regexp_full_match(substring(RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 24, 6) AS INTEGER) END = q.ref
      WHEN 'account' THEN CASE WHEN regexp_full_match(substring(RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(RecInput, 37, 6) AS INTEGER) END = q.ref
      WHEN 'measure' THEN TRUE
    END AS elig
  FROM reqs q JOIN reaex6 r ON r.idFile = q.idFile
), prof AS (
  SELECT id, count(*) FILTER (WHERE bad) AS bad, count(*) FILTER (WHERE elig) AS elig, count(*) AS recs
  FROM flagged GROUP BY id
), st AS (
  SELECT q.*, CASE WHEN coalesce(p.bad, 0) > 0 THEN 'KO'
                   WHEN coalesce(p.elig, 0) = 0 THEN 'OK - NO DATA TO PROCESS' ELSE 'OK' END AS status,
         coalesce(p.recs, 0) AS recs
  FROM reqs q LEFT JOIN prof p ON p.id = q.id
), ck AS (
  SELECT DISTINCT q.id, substring(r.RecInput, 3, 5) AS BANCA, substring(r.RecInput, 8, 16) AS NDG, CASE WHEN regexp_full_match(substring(r.RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(r.RecInput, 24, 6) AS INTEGER) END AS PERIODO_RIF
  FROM st q JOIN reaex6 r ON r.idFile = q.idFile
  WHERE q.layout = 'customer' AND q.status = 'OK' AND CASE WHEN regexp_full_match(substring(r.RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(r.RecInput, 24, 6) AS INTEGER) END = q.ref
), ak AS (
  SELECT DISTINCT q.id, substring(r.RecInput, 3, 5) AS BANCA, substring(r.RecInput, 8, 5) AS COD_UO, substring(r.RecInput, 13, 24) AS NUM_PARTITA, CASE WHEN regexp_full_match(substring(r.RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(r.RecInput, 37, 6) AS INTEGER) END AS PERIODO_RIF
  FROM st q JOIN reaex6 r ON r.idFile = q.idFile
  WHERE q.layout = 'account' AND q.status = 'OK' AND CASE WHEN regexp_full_match(substring(r.RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(r.RecInput, 37, 6) AS INTEGER) END = q.ref
), cp AS (
  SELECT k.id, s.* FROM reagdg s JOIN ck k ON s.BANCA = k.BANCA AND s.NDG = k.NDG AND s.PERIODO_RIF = k.PERIODO_RIF
), ap AS (
  SELECT k.id, s.* FROM readdr s JOIN ak k ON s.BANCA = k.BANCA AND s.COD_UO = k.COD_UO
     AND s.NUM_PARTITA = k.NUM_PARTITA AND s.PERIODO_RIF = k.PERIODO_RIF
), n AS (
  SELECT id, 'REAGDG' AS tabella, count(*) AS n FROM cp GROUP BY id
  UNION ALL SELECT id, 'READDR', count(*) FROM ap WHERE COD_STATO_KTO <> 'S005' GROUP BY id
  UNION ALL SELECT p.id, 'REAATN', count(*) FROM reaatn a JOIN cp p ON a.BANCA = p.BANCA AND a.NDG = p.NDG GROUP BY p.id
  UNION ALL SELECT p.id, 'REAATR', count(*) FROM reaatr a JOIN ap p ON a.BANCA = p.BANCA AND a.COD_UO = p.COD_UO
      AND a.NUM_PARTITA = p.NUM_PARTITA GROUP BY p.id
), outcomes AS (
  SELECT q.id, q.tabella, q.idFile, q.processId, q.status,
         CAST(CASE WHEN q.status <> 'OK' THEN 0
                   WHEN q.tabella = 'READVC' THEN q.recs
                   ELSE coalesce(n.n, 0) END AS BIGINT) AS rows_written
  FROM st q LEFT JOIN n ON n.id = q.id AND n.tabella = q.tabella
)
SELECT * FROM outcomes
