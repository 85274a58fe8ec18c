-- Account attributes whose account exists in no month.
SELECT a.* FROM reaatr a
WHERE NOT EXISTS (SELECT 1 FROM readdr s WHERE s.BANCA = a.BANCA AND s.COD_UO = a.COD_UO
                  AND s.NUM_PARTITA = a.NUM_PARTITA)
