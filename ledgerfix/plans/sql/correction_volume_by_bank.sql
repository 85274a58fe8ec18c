-- Records and files per layout and bank text.
WITH layouts AS (
  SELECT DISTINCT idFile, CASE tabella WHEN 'REAGDG' THEN 'customer' WHEN 'REAATN' THEN 'customer' WHEN 'READDR' THEN 'account' WHEN 'REAATR' THEN 'account' WHEN 'READVC' THEN 'measure' END AS layout FROM semaforo
)
SELECT l.layout, substring(r.RecInput, 3, 5) AS BANCA, count(*) AS records, count(DISTINCT r.idFile) AS files
FROM reaex6 r JOIN layouts l ON r.idFile = l.idFile
WHERE l.layout IS NOT NULL
GROUP BY ALL
