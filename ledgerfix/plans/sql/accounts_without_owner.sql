-- Account rows whose owner is null or has no customer row in the same bank and month.
SELECT a.BANCA, a.COD_UO, a.NUM_PARTITA, a.PERIODO_RIF, a.NDG,
       CASE WHEN a.NDG IS NULL THEN 'no owner' ELSE 'owner not found' END AS problem
FROM readdr a
WHERE NOT EXISTS (SELECT 1 FROM reagdg c WHERE c.BANCA = a.BANCA AND c.NDG = a.NDG AND c.PERIODO_RIF = a.PERIODO_RIF)
