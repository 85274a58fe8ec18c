-- Final stream output: the registry raised to every request with an OK run.
WITH loads AS (
  SELECT DISTINCT provenienza, tipoCaricamento AS tipo_caricamento, abi AS banca, tabella, id AS semaforo_id
  FROM semaforo WHERE id IN (SELECT semaforo_id FROM subprocess_log WHERE status = 'OK')
), merged AS (
  SELECT provenienza, tipo_caricamento, banca, tabella, semaforo_id FROM registro_mensile
  UNION ALL
  SELECT * FROM loads
)
SELECT provenienza, tipo_caricamento, banca, tabella, max(semaforo_id) AS semaforo_id
FROM merged GROUP BY ALL
