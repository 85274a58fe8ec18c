-- Final stream output: records, null records and records with a payload per file.
SELECT idFile, count(*) AS records, count(*) FILTER (WHERE RecInput IS NULL) AS null_records,
       count(DatiOut) AS with_payload
FROM reaex6 GROUP BY idFile
