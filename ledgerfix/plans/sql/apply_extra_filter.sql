-- Account rows satisfying the accounts entity's configured predicate
-- (COD_STATO_KTO <> 'S005').
SELECT * FROM readdr WHERE COD_STATO_KTO <> 'S005'
