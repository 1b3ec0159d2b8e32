"""Raw-to-Gold worked example with ten synthetic rows and hand-computed expected results."""

import pytest

from fleetcensus import errors, schemas
from fleetcensus.jobs.silver import snapshot_from_table
from fleetcensus.operators import structure
from fleetcensus.operators.conform import Dimensions
from tests.support import HEADER, read_parquet_bytes, create_df

RAW_ROWS = [
    (" são paulo ", "Campinas", "FIAT/UNO", "2010", "10", None),
    ("SAO PAULO", "Campinas", "VW/GOL  1.0", "2020", "30", None),
    ("SAO PAULO", "São Carlos", "I/TOYOTA COROLLA", "Sem Informação", "10", None),
    ("PARANÁ", "Maringá", "fiat/uno", "2014", "20.0", None),
    ("PARANA", None, "RAM/RAMPAGE", "2025", "5", None),
    ("GUANABARA", "Rio", "FIAT/RAM 700", "2022", "5", None),
    ("ACRE", "Xapuri", "FIAT", "2000", "1,5", None),
    ("ACRE", "Xapuri", "FIATALLIS/FG85", "1990", "99", None),
    (None, None, None, None, None, None),
    ("ATLANTIDA", "Vila", "VOLKSWAGEN/GOL 1.0", "2004", "20", None),
]
STATES = [
    ("SAO PAULO", "SP", True),
    ("SAO PAULO", "XX", False),
    ("PARANA", "PR", True),
    ("ACRE", "AC", True),
    ("GUANABARA", "RJ", False),
]
RULES = [
    (0, "FIAT", "FIAT"),
    (1, "VW", "VOLKSWAGEN"),
    (2, "VOLKSWAGEN", "VOLKSWAGEN"),
    (3, "TOYOTA", "TOYOTA"),
    (4, "RAM", "RAM"),
]
PREVIOUS_TOTALS = {"SP": 45, "AC": 2, "BA": 7}

EXPECTED_SILVER = [
    ("SP", "CAMPINAS", "FIAT", "UNO", 2010, 10, 14),
    ("SP", "CAMPINAS", "VOLKSWAGEN", "VW GOL 1.0", 2020, 30, 4),
    ("SP", "SAO CARLOS", "TOYOTA", "I COROLLA", None, 10, None),
    ("PR", "MARINGA", "FIAT", "UNO", 2014, 20, 10),
    ("PR", "NAN", "RAM", "RAMPAGE", 2025, 5, -1),
    (None, "RIO", "RAM", "FIAT 700", 2022, 5, 2),
    ("AC", "XAPURI", "FIAT", "", 2000, None, 24),
    (None, "VILA", "VOLKSWAGEN", "GOL 1.0", 2004, 20, 20),
]
EXPECTED_GOLD = {
    "perfil_frota_uf": [("AC", 0, None), ("PR", 25, 7.8), ("SP", 50, 5.2)],
    "maturidade_municipal": [
        ("PR", "MARINGA", 20, 10),
        ("SP", "CAMPINAS", 40, 6.5),
        ("SP", "SAO CARLOS", 10, 0),
        ("PR", "NAN", 5, -1),
        ("AC", "XAPURI", 0, None),
    ],
    "penetracao_montadoras": [
        ("VOLKSWAGEN", 50, 0.5),
        ("FIAT", 30, 0.3),
        ("RAM", 10, 0.1),
        ("TOYOTA", 10, 0.1),
    ],
    "penetracao_modelos": [
        ("UNO", 30, 0.3),
        ("VW GOL 1.0", 30, 0.3),
        ("GOL 1.0", 20, 0.2),
        ("I COROLLA", 10, 0.1),
        ("FIAT 700", 5, 0.05),
        ("RAMPAGE", 5, 0.05),
        ("", 0, 0),
    ],
    "concentracao_modelos": [
        ("UNO", 30, 1, 0.3),
        ("VW GOL 1.0", 30, 2, 0.6),
        ("GOL 1.0", 20, 3, 0.8),
        ("I COROLLA", 10, 4, 0.9),
        ("FIAT 700", 5, 5, 0.95),
        ("RAMPAGE", 5, 6, 1),
        ("", 0, 7, 1),
    ],
    "proxy_emplacamento": [("AC", 0, 2, -2), ("PR", 25, 0, 25), ("SP", 50, 45, 5)],
}


def create_raw_df(spark, rows):
    return create_df(
        spark, rows, dict.fromkeys([*HEADER.split(";"), " Va`zia "], "string")
    )


@pytest.fixture(scope="module")
def rules(spark):
    return Dimensions.load(
        create_df(spark, STATES, schemas.STATE_LOOKUP),
        create_df(spark, RULES, schemas.MAKER_RULES),
    )


def test_normalizes_headers_and_maps_columns(spark):
    bronze_df = structure.normalize_headers(create_raw_df(spark, RAW_ROWS))
    assert bronze_df.columns[3:] == [
        "ano_fabricação_veículo_crv",
        "qtd._veículos",
        "va`zia",
    ]
    assert structure.map_columns(bronze_df).columns == [
        *schemas.SOURCE_COLUMNS.values(),
        "VA`ZIA",
    ]


@pytest.mark.parametrize(
    ("rows", "error", "message"),
    [
        (
            [("ACRE", "X", "FIAT", "2000", None, "x")],
            errors.MissingColumnsError,
            "quantidade",
        ),
        (RAW_ROWS[7:8], errors.EmptySnapshotError, "no classified rows"),
        (RAW_ROWS, errors.ModelContractError, "RAMPAGE"),
    ],
)
def test_invalid_input_raises_without_writing_snapshot(
    spark, rules, lake, rows, error, message
):
    with pytest.raises(error, match=message):
        snapshot_from_table(
            create_raw_df(spark, rows), "d", 202405, rules, lake, strict=True
        )
    assert not read_parquet_bytes(lake.root)
