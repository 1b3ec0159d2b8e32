"""Test reports against hand-computed results on a small synthetic dataset of edge cases."""

import hashlib

import pytest

from fleetcensus.plans import fleet
from tests.support import assert_same_rows, make_catalog_body, utc, write_tables

DEC = ("a", 202312)
MAR = ("a", 202403)
LAST = ("a", 202412)
OTHER = ("b", 202411)

SILVER_ROWS = [
    (*DEC, "NO", "VILA", "ZUR", "X", 2020, 10, 3),
    (*DEC, "NO", "VILA", "ZUR", "X", 2020, 10, 3),
    (*DEC, "NO", "NAN", "VEL", "", None, 20, None),
    (*DEC, None, "RIO", "ZUR", "ZURPADOR", 2003, 10, 20),
    (*MAR, "NO", "VILA", "ZUR", "X", 2020, 15, 4),
    (*MAR, "NO", "VILA", "ZUR", "Y", 2025, 5, -1),
    (*MAR, "SJ", None, "OBT", "X", 2014, None, 10),
    (*LAST, "NO", "VILA", "ZUR", "X", 2020, 15, 4),
    (*LAST, "NO", "VILA", "VEL", "", None, 44, None),
    (*OTHER, "SJ", "VILA", "ZUR", "X", 2019, 2, 5),
    (*OTHER, "SJ", "VILA", "VEL", "Y", 2019, -2, 5),
]
OLD_YEAR = utc("2024-12-31T23:00")
NEW_YEAR = utc("2025-01-01T00:00")
BRONZE_ROWS = [
    (1, *OTHER, utc("2024-12-31T23:59"), "norte", "São", "zur/x", "2020", "20", None),
    (2, *OTHER, OLD_YEAR, " NORTE", "SAO", "ZUR/X ", "2.02e3", "20.0", "again"),
    (3, *OTHER, NEW_YEAR, "antigo", "V", "VEL/ZUR", "s/d", "5", None),
    (4, *OTHER, NEW_YEAR, "sem", "V", "ZUR SUCATA", "2020", "1,5", None),
    (5, *OTHER, NEW_YEAR, "Marte", "V", "nova", "2020", "4955", None),
    (6, *OTHER, NEW_YEAR, None, None, None, None, None, None),
    (7, *LAST, NEW_YEAR, "norte", "V", "NOVA", "2020", None, None),
]
DAY = {day: utc(f"2025-01-0{day}") for day in range(1, 6)}
A = hashlib.md5(b"A").hexdigest()
EMPTY = hashlib.md5(b"").hexdigest()
CATALOG_BODY = make_catalog_body({"url": "u", "format": "CSV"})

TABLES = {
    "fleet_snapshots": SILVER_ROWS,
    "fleet_bronze": BRONZE_ROWS,
    "dim_uf": [("NORTE", "NO", True), ("ANTIGO", "AN", False), ("SEM", None, True)],
    "dim_uf_draft": [
        ("NORTE", "NO", True),
        ("NORTE", "NX", True),
        *[("ANTIGO", "AN", True)] * 2,
    ],
    "dim_montadoras": [
        (1, "VEL", "VELTRA"),
        (2, "ZUR", "ZUR"),
        (3, "Z.R", "ZUR"),
        (4, "SUCATA", None),
        (5, "zur", "ZUR"),
    ],
    "dim_montadoras_draft": [
        (1, "ZUR", "ZUR"),
        (2, "VEL", "VELTRA"),
        (3, "NOVA", "NOVA"),
    ],
    "catalog_responses": [
        (1, "a", DAY[1], CATALOG_BODY),
        (2, "b", DAY[1], CATALOG_BODY),
        (3, "c", DAY[2], ""),
    ],
    "landed_files": [
        (4, "a", "u", "CSV", DAY[1], b"A"),
        (3, "a", "u", "CSV", DAY[2], b"A"),
        (1, "a", "u", "CSV", DAY[3], b""),
        (2, "a", "u", "CSV", DAY[3], b"A"),
        (5, "b", "u", "ZIP", DAY[1], b"A"),
        (6, "b", "not chosen", "CSV", DAY[5], b""),
    ],
    "hash_ledger": [(1, "b", DAY[2], A + "\n"), (2, "b", DAY[1], EMPTY)],
}


def test_outliers_require_five_changes_and_average_over_month_gaps(spark, tmp_path):
    fleet_sizes = {
        202401: 0,
        202402: 2,
        202404: 6,
        202405: 9,
        202406: 109,
        202407: 10,
        202408: 13,
    }
    rows = [
        ("a", month, "NO", "V", "ZUR", "X", None, size, None)
        for month, size in fleet_sizes.items()
    ]
    rows += [
        ("a", month, "SJ", "V", "ZUR", "X", None, 1, None)
        for month in list(fleet_sizes)[-4:]
    ]
    monthly_rates = dict(zip(list(fleet_sizes)[1:], [2, 2, 3, 100, -99, 3]))
    assert_same_rows(
        fleet.net_addition_outliers(
            spark, write_tables(tmp_path, fleet_snapshots=rows)
        ),
        [
            ("a", month, "NO", rate, 2.5, 0.5, rate - 2.5)
            for month, rate in monthly_rates.items()
        ],
    )
