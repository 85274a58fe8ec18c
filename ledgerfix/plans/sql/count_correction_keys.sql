-- Records of last month (before the most recent request's date) per keys file.
WITH layouts AS (
  SELECT DISTINCT idFile, CASE tabella WHEN 'REAGDG' THEN 'customer' WHEN 'REAATN' THEN 'customer' WHEN 'READDR' THEN 'account' WHEN 'REAATR' THEN 'account' WHEN 'READVC' THEN 'measure' END AS layout FROM semaforo
), files AS (
  SELECT DISTINCT idFile FROM layouts WHERE layout IN ('customer', 'account')
), months AS (
  SELECT r.idFile, CASE l.layout WHEN 'customer' THEN CASE WHEN regexp_full_match(substring(r.RecInput, 24, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(r.RecInput, 24, 6) AS INTEGER) END WHEN 'account' THEN CASE WHEN regexp_full_match(substring(r.RecInput, 37, 6), '[+-]?[0-9]+') THEN TRY_CAST(substring(r.RecInput, 37, 6) AS INTEGER) END END AS month
  FROM reaex6 r JOIN layouts l ON r.idFile = l.idFile
  WHERE l.layout IN ('customer', 'account')
)
SELECT f.idFile,
       CAST((SELECT count(*) FROM months m WHERE m.idFile = f.idFile AND m.month = CAST(strftime(CAST((SELECT max(ts_richiesta) FROM semaforo) AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)) AS BIGINT) AS n
FROM files f
