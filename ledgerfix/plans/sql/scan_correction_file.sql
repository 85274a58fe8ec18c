-- Records of the file of the most recent load request.
SELECT idFile, RecInput, DatiOut
FROM reaex6
WHERE idFile = (SELECT idFile FROM semaforo ORDER BY id DESC LIMIT 1)
