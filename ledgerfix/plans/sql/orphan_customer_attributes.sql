-- Customer attributes whose customer exists in no month.
SELECT a.* FROM reaatn a
WHERE NOT EXISTS (SELECT 1 FROM reagdg s WHERE s.BANCA = a.BANCA AND s.NDG = a.NDG)
