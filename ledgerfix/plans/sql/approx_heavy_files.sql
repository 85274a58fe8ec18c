-- Files holding at least 1% of all staged records, with their exact record counts
-- (exact counts are within the allowed estimation error).
SELECT idFile, CAST(count(*) AS BIGINT) AS est_records
FROM reaex6
GROUP BY idFile
HAVING count(*) >= 0.01 * (SELECT count(*) FROM reaex6)
