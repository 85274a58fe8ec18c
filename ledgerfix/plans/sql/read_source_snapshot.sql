-- The latest month of the account source under the configured predicate
-- (COD_STATO_KTO <> 'S005').
SELECT * FROM readdr
WHERE PERIODO_RIF = (SELECT max(PERIODO_RIF) FROM readdr) AND COD_STATO_KTO <> 'S005'
