"""Column names and SQL types of the tables that the library reads and writes."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# A snapshot is a dataset's full vehicle count for one month, encoded as yyyymm.
SNAPSHOT_KEY: Schema = {"dataset": "string", "snapshot": "int"}

# Silver data contract. Each row is an aggregate vehicle count, not an individual vehicle.
SILVER: Schema = {
    "uf": "string",
    "municipio": "string",
    "montadora": "string",
    "modelo": "string",
    "ano_fabricacao": "double",
    "quantidade_veiculos": "double",
    "idade_veiculo": "double",
}
SNAPSHOTS: Schema = {**SNAPSHOT_KEY, **SILVER}

# Maps the five required source headers, after normalization, to internal column names.
SOURCE_COLUMNS: Mapping[str, str] = {
    "UF": "uf",
    "MUNICIPIO": "municipio",
    "MARCA_MODELO": "marca_modelo",
    "ANO_FABRICACAO_VEICULO_CRV": "ano_fabricacao",
    "QTD_VEICULOS": "quantidade_veiculos",
}

# Source columns of a raw line, loaded as strings: the required five plus a free-text remark.
REQUIRED_CELLS = tuple(header.lower() for header in SOURCE_COLUMNS)
RAW_CELLS = (*REQUIRED_CELLS, "observacao")

LINE_KEY: Schema = {"row_id": "bigint"}
RAW_LINES: Schema = {
    **LINE_KEY,
    **SNAPSHOT_KEY,
    "loaded_at": "timestamp",
    **dict.fromkeys(RAW_CELLS, "string"),
}
CATALOG_RESPONSES: Schema = {
    "response_id": "bigint",
    "dataset": "string",
    "fetched_at": "timestamp",
    "body": "string",
}
LANDED_FILES: Schema = {
    "file_id": "bigint",
    "dataset": "string",
    "url": "string",
    "format": "string",
    "landed_at": "timestamp",
    "content": "binary",
}
HASHES: Schema = {
    "run_id": "bigint",
    "dataset": "string",
    "saved_at": "timestamp",
    "md5": "string",
}
STATE_LOOKUP: Schema = {
    "uf_original": "string",
    "uf_canonica": "string",
    "ativo": "boolean",
}
MAKER_RULES: Schema = {
    "rule_order": "bigint",
    "padrao_match": "string",
    "montadora_canonica": "string",
}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
