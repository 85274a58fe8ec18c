-- Every account snapshot row numbered in the accounts' output order.
SELECT *, CAST(row_number() OVER (ORDER BY NUM_PARTITA ASC NULLS FIRST, BANCA ASC NULLS FIRST, COD_UO ASC NULLS FIRST, PERIODO_RIF ASC NULLS FIRST, COD_PROVN_DATI_RED ASC NULLS FIRST, FORMA_TECNICA ASC NULLS FIRST, COD_DIVISA ASC NULLS FIRST, NDG ASC NULLS FIRST, PTF_RAPPORTO ASC NULLS FIRST, ID_MIGRZ_KTO ASC NULLS FIRST, CANALE_VENDITA ASC NULLS FIRST, SUB_ID_MIGR_RAPPORTO ASC NULLS FIRST, UO_PTF_RAPPORTO ASC NULLS FIRST, COD_STATO_KTO ASC NULLS FIRST, COD_PRODOTTO_LEGACY ASC NULLS FIRST, COD_PRODOTTO_RAPPORTO ASC NULLS FIRST, DESK_RAPPORTO ASC NULLS FIRST, COD_RAPP_ANAG ASC NULLS FIRST, COD_TIP_TASSO ASC NULLS FIRST, DATA_ACCENSIONE ASC NULLS FIRST, DATA_ESTINZIONE ASC NULLS FIRST, DATA_SCADENZA ASC NULLS FIRST, PTF_SPECCHIO ASC NULLS FIRST, COD_CANALE_PROPOSTA ASC NULLS FIRST, PRIORITA_DESK_RAPPORTO ASC NULLS FIRST, DESK_RENDICONTATIVO_RAPPORTO ASC NULLS FIRST, PRODOTTO_COMMERCIALE_DINAMICO ASC NULLS FIRST, COD_DIVISIONE ASC NULLS FIRST, COD_DIVISIONE_COMMERCIALE ASC NULLS FIRST, DATA_VA ASC NULLS FIRST, DATA_INS ASC NULLS FIRST) AS BIGINT) AS ROW_N
FROM readdr
