-- Measure rows with a null slot before their last filled slot.
WITH s AS (
  SELECT BANCA, COD_UO, NUM_PARTITA, COD_PRODOTTO, TIPO_OPERAZIONE, CANALE, PRODOTTO_COMM, PORTAFOGLIO, DESK_RENDICONTATIVO, PTF_SPECCHIO, COD_DATO, COD_PROVN_DATI_RED, DATA_VA,
         CAST(VALORE_P01 IS NOT NULL AS INTEGER) + CAST(VALORE_P02 IS NOT NULL AS INTEGER) + CAST(VALORE_P03 IS NOT NULL AS INTEGER) + CAST(VALORE_P04 IS NOT NULL AS INTEGER) + CAST(VALORE_P05 IS NOT NULL AS INTEGER) + CAST(VALORE_P06 IS NOT NULL AS INTEGER) + CAST(VALORE_P07 IS NOT NULL AS INTEGER) + CAST(VALORE_P08 IS NOT NULL AS INTEGER) + CAST(VALORE_P09 IS NOT NULL AS INTEGER) + CAST(VALORE_P10 IS NOT NULL AS INTEGER) + CAST(VALORE_P11 IS NOT NULL AS INTEGER) + CAST(VALORE_P12 IS NOT NULL AS INTEGER) + CAST(VALORE_P13 IS NOT NULL AS INTEGER) + CAST(VALORE_P14 IS NOT NULL AS INTEGER) + CAST(VALORE_P15 IS NOT NULL AS INTEGER) + CAST(VALORE_P16 IS NOT NULL AS INTEGER) + CAST(VALORE_P17 IS NOT NULL AS INTEGER) + CAST(VALORE_P18 IS NOT NULL AS INTEGER) + CAST(VALORE_P19 IS NOT NULL AS INTEGER) + CAST(VALORE_P20 IS NOT NULL AS INTEGER) + CAST(VALORE_P21 IS NOT NULL AS INTEGER) + CAST(VALORE_P22 IS NOT NULL AS INTEGER) + CAST(VALORE_P23 IS NOT NULL AS INTEGER) + CAST(VALORE_P24 IS NOT NULL AS INTEGER) + CAST(VALORE_P25 IS NOT NULL AS INTEGER) + CAST(VALORE_P26 IS NOT NULL AS INTEGER) + CAST(VALORE_P27 IS NOT NULL AS INTEGER) + CAST(VALORE_P28 IS NOT NULL AS INTEGER) + CAST(VALORE_P29 IS NOT NULL AS INTEGER) + CAST(VALORE_P30 IS NOT NULL AS INTEGER) + CAST(VALORE_P31 IS NOT NULL AS INTEGER) + CAST(VALORE_P32 IS NOT NULL AS INTEGER) + CAST(VALORE_P33 IS NOT NULL AS INTEGER) + CAST(VALORE_P34 IS NOT NULL AS INTEGER) + CAST(VALORE_P35 IS NOT NULL AS INTEGER) + CAST(VALORE_P36 IS NOT NULL AS INTEGER) AS filled_slots,
         GREATEST(CASE WHEN VALORE_P01 IS NOT NULL THEN 1 ELSE 0 END, CASE WHEN VALORE_P02 IS NOT NULL THEN 2 ELSE 0 END, CASE WHEN VALORE_P03 IS NOT NULL THEN 3 ELSE 0 END, CASE WHEN VALORE_P04 IS NOT NULL THEN 4 ELSE 0 END, CASE WHEN VALORE_P05 IS NOT NULL THEN 5 ELSE 0 END, CASE WHEN VALORE_P06 IS NOT NULL THEN 6 ELSE 0 END, CASE WHEN VALORE_P07 IS NOT NULL THEN 7 ELSE 0 END, CASE WHEN VALORE_P08 IS NOT NULL THEN 8 ELSE 0 END, CASE WHEN VALORE_P09 IS NOT NULL THEN 9 ELSE 0 END, CASE WHEN VALORE_P10 IS NOT NULL THEN 10 ELSE 0 END, CASE WHEN VALORE_P11 IS NOT NULL THEN 11 ELSE 0 END, CASE WHEN VALORE_P12 IS NOT NULL THEN 12 ELSE 0 END, CASE WHEN VALORE_P13 IS NOT NULL THEN 13 ELSE 0 END, CASE WHEN VALORE_P14 IS NOT NULL THEN 14 ELSE 0 END, CASE WHEN VALORE_P15 IS NOT NULL THEN 15 ELSE 0 END, CASE WHEN VALORE_P16 IS NOT NULL THEN 16 ELSE 0 END, CASE WHEN VALORE_P17 IS NOT NULL THEN 17 ELSE 0 END, CASE WHEN VALORE_P18 IS NOT NULL THEN 18 ELSE 0 END, CASE WHEN VALORE_P19 IS NOT NULL THEN 19 ELSE 0 END, CASE WHEN VALORE_P20 IS NOT NULL THEN 20 ELSE 0 END, CASE WHEN VALORE_P21 IS NOT NULL THEN 21 ELSE 0 END, CASE WHEN VALORE_P22 IS NOT NULL THEN 22 ELSE 0 END, CASE WHEN VALORE_P23 IS NOT NULL THEN 23 ELSE 0 END, CASE WHEN VALORE_P24 IS NOT NULL THEN 24 ELSE 0 END, CASE WHEN VALORE_P25 IS NOT NULL THEN 25 ELSE 0 END, CASE WHEN VALORE_P26 IS NOT NULL THEN 26 ELSE 0 END, CASE WHEN VALORE_P27 IS NOT NULL THEN 27 ELSE 0 END, CASE WHEN VALORE_P28 IS NOT NULL THEN 28 ELSE 0 END, CASE WHEN VALORE_P29 IS NOT NULL THEN 29 ELSE 0 END, CASE WHEN VALORE_P30 IS NOT NULL THEN 30 ELSE 0 END, CASE WHEN VALORE_P31 IS NOT NULL THEN 31 ELSE 0 END, CASE WHEN VALORE_P32 IS NOT NULL THEN 32 ELSE 0 END, CASE WHEN VALORE_P33 IS NOT NULL THEN 33 ELSE 0 END, CASE WHEN VALORE_P34 IS NOT NULL THEN 34 ELSE 0 END, CASE WHEN VALORE_P35 IS NOT NULL THEN 35 ELSE 0 END, CASE WHEN VALORE_P36 IS NOT NULL THEN 36 ELSE 0 END) AS last_filled_slot
  FROM readvc
)
SELECT *, last_filled_slot - filled_slots AS gaps FROM s WHERE last_filled_slot - filled_slots > 0
