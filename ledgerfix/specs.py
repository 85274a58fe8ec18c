"""Static description of the data: record layouts, entities and columns.

Column names keep the source's upper case because they are the names the
masters and the targets use.
"""

from __future__ import annotations

from dataclasses import dataclass

# Load statuses reported for a correction run.
STATUS_OK = "OK"
STATUS_NO_DATA = "OK - NO DATA TO PROCESS"
STATUS_KO = "KO"
STATUS_RUNNING = "RUNNING"

# Record layouts of the staging table.
CUSTOMER = "customer"
ACCOUNT = "account"
MEASURE = "measure"

# Request table codes and the layout of the files they name.
TABLE_LAYOUT = {
    "REAGDG": CUSTOMER,
    "REAATN": CUSTOMER,
    "READDR": ACCOUNT,
    "REAATR": ACCOUNT,
    "READVC": MEASURE,
}


@dataclass(frozen=True)
class Field:
    """A fixed-width field of a staging record, 1-based as Spark's substring."""

    name: str
    pos: int
    length: int
    integer: bool = False


@dataclass(frozen=True)
class KeyLayout:
    """Fixed-width key layout of one record kind."""

    name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def month_field(self) -> Field | None:
        for f in self.fields:
            if f.name == "PERIODO_RIF":
                return f
        return None


CUSTOMER_KEY = KeyLayout(
    CUSTOMER,
    (
        Field("BANCA", 3, 5),
        Field("NDG", 8, 16),
        Field("PERIODO_RIF", 24, 6, integer=True),
    ),
)

ACCOUNT_KEY = KeyLayout(
    ACCOUNT,
    (
        Field("BANCA", 3, 5),
        Field("COD_UO", 8, 5),
        Field("NUM_PARTITA", 13, 24),
        Field("PERIODO_RIF", 37, 6, integer=True),
    ),
)

MEASURE_KEY = KeyLayout(
    MEASURE,
    (
        Field("BANCA", 3, 5, integer=True),
        Field("COD_UO", 8, 5),
        Field("NUM_PARTITA", 13, 24),
    ),
)

KEY_LAYOUTS = {CUSTOMER: CUSTOMER_KEY, ACCOUNT: ACCOUNT_KEY, MEASURE: MEASURE_KEY}

# What records of a keys file begin with.
RECORD_PREFIX = {CUSTOMER: "01", ACCOUNT: "02"}

# Payload keys of a measure record and the characters a value may hold.
STANDARD_CHARS = "A-Za-z0-9_.+\\-"
PAYLOAD_CHARS = {
    "PERIODO": STANDARD_CHARS,
    "PTF_SPECCHIO": STANDARD_CHARS + "€",
    "PROVN": STANDARD_CHARS,
    "COD_PRODOTTO": STANDARD_CHARS,
    "TIPO_OPERAZIONE": STANDARD_CHARS,
    "CANALE": STANDARD_CHARS,
    "PRODOTTO_COMM": STANDARD_CHARS,
    "PORTAFOGLIO": STANDARD_CHARS,
    "DESK_RENDICONTATIVO": STANDARD_CHARS,
    "CODICE": STANDARD_CHARS,
    "VALORE": "0-9_.+\\-",
}
PAYLOAD_KEYS = list(PAYLOAD_CHARS)

# Typed measure correction row, in output order.
MEASURE_ROW_COLUMNS = [
    "BANCA", "COD_UO", "NUM_PARTITA", "PERIODO_RIF", "PTF_SPECCHIO", "PROVN",
    "COD_PRODOTTO", "TIPO_OPERAZIONE", "CANALE", "PRODOTTO_COMM", "PORTAFOGLIO",
    "DESK_RENDICONTATIVO", "CODICE", "VALORE",
]
AMOUNT_TYPE = "decimal(24,6)"

LINEAGE_COLUMNS = ["COD_ID_UTENTE_RETT", "COD_ID_FILE_RETT", "ID_PROCESSO"]
FILE_PARTITION_COLUMN = "COD_ID_FILE_RETT"

CUSTOMER_COLUMNS = [
    "BANCA", "NDG", "INTESTAZIONE", "CODICE_FISCALE", "COD_TIP_NDG", "COD_PIVA",
    "COD_STATO_NDG", "COD_SPECIE_GIURIDICA", "COD_UO_CAPOFILA", "DATA_NASC_COST",
    "COD_COMUNE_NASCITA", "COD_PROVNC_NASCT_COST", "COD_CAP_RESIDENZA",
    "DES_COMUNE_RESIDENZA", "COD_PROVINCIA_RESIDENZA", "COD_SOTTOSEGMENTO_ECONOMICO",
    "COD_SOTTOSEGMENTO_COMMERCIALE", "COD_CLI_NOPROFIT", "COD_SEGMENTO_ECONOMICO",
    "COD_PTF_CDG", "COD_PTF_SPECCHIO", "COD_UTENZA_MODULO", "COD_SEGM_CDG",
    "COD_DESK_CLIENTE", "CLASSE_SOA_UO_PTF", "COD_MODULO_CDG", "COD_GESTORE_REMOTO",
    "RIF_REGOLA_DESK", "COD_BU_TERRTRL", "COD_TIP_GESTR_GRM", "COD_ATECO",
    "COD_TIP_GESTR_INDUSTRY", "COD_RAE", "COD_BU", "COD_SAE", "COD_GRM", "COD_SESSO",
    "COD_UTENZA_GRM", "COD_CAPO_INDUSTRY", "COD_NDG_PREVLNT", "COD_ABI_SNDG_NDG_PREV",
    "COD_SNDG_NDG_PREV", "FLG_RESIDENTE", "COD_RILVNZ_ARTCL_136_TUB",
    "COD_RILVNZ_ARTCL_53_TUB", "COD_RILVNZ_CONSOB", "COD_RILVNZ_IAS_24",
    "COD_NDG_NO_PUSP", "COD_TIP_GESTN", "FLG_CAPO_FILR", "FLG_APPRTNZ_FILR", "COD_SAG",
    "MACRO_CLUSTER_RATING", "CLUSTER_RATING", "CLASSE_UNICA_RATING", "PD_MEDIA",
    "PROV_RATING", "COD_COLORE_CLASSE_CRA", "COD_CLASSE_RATING_PIU_CRA", "COD_CDN",
    "SEGMENTO_REGOLAMENTARE", "SEGMENTO_COMPORTAMENTALE", "FLG_CONDIVISO", "DATA_VA",
    "DATA_INS", "PERIODO_RIF",
]

CUSTOMER_ATTRIBUTE_COLUMNS = ["BANCA", "NDG", "COD_ATTRIBUTO", "VALORE_ATTRIBUTO", "DATA_INS"]

ACCOUNT_COLUMNS = [
    "BANCA", "COD_UO", "NUM_PARTITA", "COD_PROVN_DATI_RED", "FORMA_TECNICA",
    "COD_DIVISA", "NDG", "PTF_RAPPORTO", "ID_MIGRZ_KTO", "CANALE_VENDITA",
    "SUB_ID_MIGR_RAPPORTO", "UO_PTF_RAPPORTO", "COD_STATO_KTO", "COD_PRODOTTO_LEGACY",
    "COD_PRODOTTO_RAPPORTO", "DESK_RAPPORTO", "COD_RAPP_ANAG", "COD_TIP_TASSO",
    "DATA_ACCENSIONE", "DATA_ESTINZIONE", "DATA_SCADENZA", "PTF_SPECCHIO",
    "COD_CANALE_PROPOSTA", "PRIORITA_DESK_RAPPORTO", "DESK_RENDICONTATIVO_RAPPORTO",
    "PRODOTTO_COMMERCIALE_DINAMICO", "COD_DIVISIONE", "COD_DIVISIONE_COMMERCIALE",
    "DATA_VA", "DATA_INS", "PERIODO_RIF",
]

ACCOUNT_ATTRIBUTE_COLUMNS = [
    "BANCA", "COD_UO", "NUM_PARTITA", "VALORE_ATTRIBUTO", "COD_ATTRIBUTO", "DATA_INS",
]

MEASURE_KEY_COLUMNS = [
    "BANCA", "COD_UO", "NUM_PARTITA", "COD_PRODOTTO", "TIPO_OPERAZIONE", "CANALE",
    "PRODOTTO_COMM", "PORTAFOGLIO", "DESK_RENDICONTATIVO", "PTF_SPECCHIO", "COD_DATO",
    "COD_PROVN_DATI_RED",
]
SLOT_COLUMNS = [f"VALORE_P{i:02d}" for i in range(1, 37)]
MEASURE_SOURCE_COLUMNS = MEASURE_KEY_COLUMNS + SLOT_COLUMNS + ["DATA_VA"]

# Measure source key column -> typed correction column it is matched with.
MEASURE_KEY_TO_CORRECTION = {
    "BANCA": "BANCA",
    "COD_UO": "COD_UO",
    "NUM_PARTITA": "NUM_PARTITA",
    "COD_PRODOTTO": "COD_PRODOTTO",
    "TIPO_OPERAZIONE": "TIPO_OPERAZIONE",
    "CANALE": "CANALE",
    "PRODOTTO_COMM": "PRODOTTO_COMM",
    "PORTAFOGLIO": "PORTAFOGLIO",
    "DESK_RENDICONTATIVO": "DESK_RENDICONTATIVO",
    "PTF_SPECCHIO": "PTF_SPECCHIO",
    "COD_DATO": "CODICE",
    "COD_PROVN_DATI_RED": "PROVN",
}


@dataclass(frozen=True)
class Entity:
    """One correctable master: its request code, source table and ordering."""

    code: str
    source: str
    layout: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    order: tuple[str, ...]
    parent: str | None = None
    parent_key: tuple[str, ...] = ()


CUSTOMERS = Entity(
    "REAGDG", "reagdg", CUSTOMER, tuple(CUSTOMER_COLUMNS),
    key=("BANCA", "NDG", "PERIODO_RIF"), order=("NDG", "BANCA", "PERIODO_RIF"),
)
CUSTOMER_ATTRIBUTES = Entity(
    "REAATN", "reaatn", CUSTOMER, tuple(CUSTOMER_ATTRIBUTE_COLUMNS),
    key=("BANCA", "NDG", "COD_ATTRIBUTO"), order=("NDG", "BANCA", "COD_ATTRIBUTO"),
    parent="REAGDG", parent_key=("BANCA", "NDG"),
)
ACCOUNTS = Entity(
    "READDR", "readdr", ACCOUNT, tuple(ACCOUNT_COLUMNS),
    key=("BANCA", "COD_UO", "NUM_PARTITA", "PERIODO_RIF"),
    order=("NUM_PARTITA", "BANCA", "COD_UO", "PERIODO_RIF"),
)
ACCOUNT_ATTRIBUTES = Entity(
    "REAATR", "reaatr", ACCOUNT, tuple(ACCOUNT_ATTRIBUTE_COLUMNS),
    key=("BANCA", "COD_UO", "NUM_PARTITA", "COD_ATTRIBUTO"),
    order=("BANCA", "COD_UO", "NUM_PARTITA", "COD_ATTRIBUTO"),
    parent="READDR", parent_key=("BANCA", "COD_UO", "NUM_PARTITA"),
)
MEASURES = Entity(
    "READVC", "readvc", MEASURE, tuple(MEASURE_SOURCE_COLUMNS),
    key=tuple(MEASURE_KEY_COLUMNS), order=("BANCA", "COD_UO", "NUM_PARTITA"),
)

ENTITIES = {e.code: e for e in (CUSTOMERS, CUSTOMER_ATTRIBUTES, ACCOUNTS, ACCOUNT_ATTRIBUTES, MEASURES)}
