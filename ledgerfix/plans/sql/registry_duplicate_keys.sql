-- Load registry keys stored more than once.
SELECT provenienza, tipo_caricamento, banca, tabella, count(*) AS n,
       min(semaforo_id) AS min_semaforo_id, max(semaforo_id) AS max_semaforo_id
FROM registro_mensile GROUP BY ALL HAVING count(*) > 1
