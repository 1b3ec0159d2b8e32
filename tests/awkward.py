"""Small input tables that cover edge cases.

All names, addresses and corrupt files here are synthetic test data.
"""

import hashlib
import random
from datetime import timedelta

from tests.support import (
    HEADER,
    make_zip_archive,
    make_catalog_body,
    make_csv_file,
    utc,
    write_tables,
)

# Includes names that are unsafe to use as directory names.
DATASETS = ["main", "007", "a/b=c+ %41", "", "março", "x" * 300]

STATES = [
    ("NORTE", "NO", True),
    ("NORTE", "XX", False),
    ("SAO JOSE", "SJ", True),
    ("SJ", "SJ", True),
    ("ANTIGO", "AN", False),
    ("TALVEZ", "TV", None),
    ("SEM CODIGO", None, True),
    ("ILHÉU", "IL", True),
    (None, "ND", True),
]
DRAFT_STATES = [
    *STATES[1:],
    ("SJ", "SX", True),
    ("SJ", "SX", True),
    ("NAN", "NN", True),
    (None, None, True),
]

RULES = [
    (40, "ZUR", "ZUR"),
    (-3, "VELTRA", "VELTRA"),
    (2, "OBT", "ORBANTO"),
    (3, "ORBANTO", "ORBANTO"),
    (5, "TVQ|TORVIQ", "TORVIQ"),
    (7, r"D\.R\.Q", "D.R.Q"),
    (8, "M(ONTE )?KURVO", "MONTE KURVO"),
    (9, None, "FANTASMA"),
    (50, "SUCATA", None),
    (11, "veltra", "VELTRA"),
    (2**40, "OBT", "ORBANTO"),
]
DRAFT_RULES = [
    *RULES[1:],
    (-9, "ZUR", "ZUR"),
    (60, "NOVAMARCA", "NOVA"),
    (61, "NAN", "ANONIMA"),
]

RAW_STATES = [
    "norte",
    " Norte\t",
    "são josé",
    "SJ",
    "ANTIGO",
    "talvez",
    "sem código",
    "Ilhéu",
    "",
]
# The third value is deliberate mojibake: UTF-8 decoded as Latin-1.
RAW_MUNICIPALITIES = ["São Luís", "São Luís", "SÃ£o LuÃ­s", "d´oeste", "Straße", " "]
RAW_TEXTS = [
    "VELTRA/TAX 1.0",
    "veltra/tax  1.0\xa0",
    "I/VELTRA TAX",
    "OBT/TAX",
    "ORBANTO/ORBANTO ORBANTOS",
    "VELTRA/ZUR CAMPO",
    "ZUR/ZURPADOR",
    "MOTORVIQ ¾",
    "TVQMAQ Nº 5",
    "D.R.Q/X\nY",
    "DXRXQ Z",
    "MKURVO A",
    "MONTE KURVO B",
    "ŁVELTRA",
    "VELTRA ŁVELTRA VELTRA_2",
    "VELTRA SUCATA",
    "VELTRA",
    "NOVAMARCA/UNO",
    "NOVAMARCA/DUE NOVAMARCA",
    "OUTRA DUE",
    "nan",
    "X " * 900 + "ZUR",
]
RAW_YEARS = ["2010", "2024.0", " 2026 ", "1e3", "sem informação", "２０１５", "0", ""]
RAW_COUNTS = [
    "1",
    "+3",
    "7.",
    ".5",
    "1.250",
    "1e2",
    "-1",
    "0",
    "1,5",
    "12D",
    "inf",
    "1e999",
    "²",
]

MUNICIPALITIES = [
    "VILA",
    "VILAS",
    "VILAO",
    "XILAO",
    "VIAL",
    "NAN",
    "",
    "A",
    "Ｚ",
    "😀",
    "😀A",
]
MODELS = ["TAX 1.0", "I TAX", "OBT TAX", "ZURPADOR", "", "Ｚ", "😀", "L" * 40_000]
MODELS += [f"SERIE {number}" for number in range(8)]

VALID_LINE = "Norte;São Luís;VELTRA/TAX;2010;4"
VARIANT_HEADER = (
    "Cód.;QTD. VEÍCULOS ;Ano Fabricacao Veículo C.R.V.; marca modelo;município; U.F. "
)

# The declared format and content of one download for each file variant.
FILES = {
    "latin": ("CSV", make_csv_file(VALID_LINE, VALID_LINE, ";;;;", "SJ;Vila")),
    "utf8": (
        "TXT",
        make_csv_file(VALID_LINE, "SJ;Łódź;ZUR/Ł;NA;2", encoding="utf-8", end="\r\n"),
    ),
    "old_mac": (
        "csv",
        b"\r\r" + make_csv_file(VALID_LINE, "", " ", VALID_LINE, end="\r")[:-1],
    ),
    "quoted": (
        "CSV",
        make_csv_file('"SJ";"a;b\r\n\nc";"ZUR ""X""";"NULL";"1"0', '""', 'a"b;;OBT;1'),
    ),
    "zipped": (
        "Zip",
        make_zip_archive(
            ("z.txt", make_csv_file(VALID_LINE)), ("a.csv", b"other\nfile")
        ),
    ),
    "respelt": (
        "CSV",
        make_csv_file("x;2;1999;OBT/Y;Vila;sj", "only this", header=VARIANT_HEADER),
    ),
    "twice": ("CSV", make_csv_file(f";{VALID_LINE};SJ;", header=f"uf;{HEADER};UF;")),
    "no_state": ("CSV", make_csv_file("Marte;Vila;ZUR;2010;4")),
    "no_maker": ("CSV", make_csv_file("SJ;Vila;OUTRA;2010;4")),
    "no_counts": ("CSV", make_csv_file("SJ;Vila;ZUR;2010;#N/A N/A")),
    "header_only": ("CSV", make_csv_file()),
    "commas": ("CSV", make_csv_file(VALID_LINE).replace(b";", b",")),
    "marks_in_header": ("PDF", b"NA;;\x00\x85\n1;2;3"),
    "empty": ("CSV", b""),
    "blank": ("CSV", b"\n\r\n"),
    "long": ("CSV", make_csv_file(VALID_LINE, VALID_LINE + ";")),
    "unclosed": ("CSV", make_csv_file(VALID_LINE, 'SJ;"Vila')),
    "cut_off": ("ZIP", make_zip_archive(("a.csv", make_csv_file(VALID_LINE)))[:-9]),
    "no_members": ("zip", make_zip_archive()),
    "not_zipped": ("ZIP", make_csv_file(VALID_LINE)),
}

INVALID_BODIES = [
    None,
    "",
    "<html>503</html>",
    make_catalog_body({"url": "u", "format": "CSV"})[:-1],
    make_catalog_body({"url": "u", "format": "CSV"}) + " trailing",
    make_catalog_body({"url": "u", "format": "CSV"}).replace('"', "'"),
    f"[{make_catalog_body({'url': 'u', 'format': 'CSV'})}]",
    make_catalog_body({"url": "u", "format": "CSV"}) + ', {"_end": false}',
    make_catalog_body({"url": "u", "format": "CSV"}) + ', {"_end": true}]',
    '{"success": false, "result": {"resources": [{"url": "u", "format": "CSV"}]}}',
    '{"success": "true", "result": {"resources": [{"url": "u", "format": "CSV"}]}}',
    '{"result": {"resources": []}}',
    '{"success": true, "result": {"resources": {"url": "u", "format": "CSV"}}}',
    '{"success": true, "result": []}',
    make_catalog_body(),
    make_catalog_body(
        None, 7, "text", [], {"url": "", "format": "CSV"}, {"url": "u", "format": None}
    ),
]
RESOURCE_NAMES = ["Frota Março", None, "", "..", "../A\\b", "n" * 400, "a\x00b"]

# The last minutes of May in UTC, when it is already June in time zones ahead of UTC.
POLLED_AT = utc("2025-05-31T23:50")


def write(folder):
    rng = random.Random(1)
    return write_tables(
        folder,
        fleet_bronze=_generate_raw_lines(rng),
        fleet_snapshots=_generate_snapshots(rng),
        dim_uf=STATES,
        dim_uf_draft=DRAFT_STATES,
        dim_montadoras=RULES,
        dim_montadoras_draft=DRAFT_RULES,
        **_generate_intake_tables(rng),
    )


def _generate_raw_lines(rng):
    pools = (
        RAW_STATES,
        RAW_MUNICIPALITIES,
        RAW_TEXTS,
        RAW_YEARS,
        RAW_COUNTS,
        [None, None, "não"],
    )
    months = [("main", month) for month in (202312, 202404, 202412, 202501, 202503)]
    months += [(dataset, 202501) for dataset in DATASETS[1:]]
    rows = [
        (*month, *(rng.choice([*pool, None]) for pool in pools))
        for month in months
        for _ in range(60)
    ]
    rows += rows[:20] + rows[:5]
    rows += [
        *[("main", 202412, None, None, None, None, None, None)] * 2,
        ("main", 202412, None, None, None, None, None, "only a remark"),
        ("main", 202412, "SJ", "Vila", "ZUR", "2010", "20.0", None),
        (
            "main",
            202412,
            " sj",
            "VILÁ",
            "zur",
            "2.01e3",
            "20",
            "same line, spelt otherwise",
        ),
        ("main", 202502, "SJ", "Vila", "ZUR", "2010", None, None),
        ("main", 202504, "SJ", "Vila", "NOVAMARCA", "2010", "3", None),
        ("void", 202501, None, None, None, None, None, None),
    ]
    start = utc("2025-01-31T22:00")
    return [
        (-index, dataset, month, start + timedelta(minutes=rng.randrange(240)), *values)
        for index, (dataset, month, *values) in enumerate(rows)
    ]


def _generate_snapshots(rng):
    months = [
        ("main", month)
        for month in (202301, 202302, 202305, 202311, 202312, 202401, 202405)
    ]
    months += [
        (dataset, month) for dataset in DATASETS[1:] for month in (202212, 202303)
    ]
    rows = []
    for dataset, month in months:
        for _ in range(rng.choice([8, 90])):
            year = rng.choice([None, 0.0, 2003.0, 2013.0, 2018.5, 2023.0, 9999.0])
            rows.append(
                (
                    dataset,
                    month,
                    rng.choice(["NO", "NO", "SJ", "IL", None]),
                    rng.choice([*MUNICIPALITIES, None]),
                    rng.choice(["VELTRA", "ZUR", "ORBANTO"]),
                    rng.choice(MODELS),
                    year,
                    rng.choice([None, 0.0, -2.0, 0.5, 1.0, 1.0, 7.0]),
                    None if year is None else month // 100 - year,
                )
            )
    return [
        *rows,
        *rows[:9],
        ("main", 202308, None, "VILA", "ZUR", "X", None, 1.0, None),
        ("main", 202309, "NO", "VILA", "ZUR", "X", 2000.0, 2.0, 23.0),
        ("main", 202309, "NO", "VILA", "VELTRA", "Y", 2020.0, -2.0, 3.0),
        ("uncounted", 202402, "SJ", None, "ZUR", "X", None, None, None),
        ("latin", 202504, "NO", "VILA", "ZUR", "X", 2000.0, 3.0, 25.0),
        ("latin", 202506, "NO", "VILA", "ZUR", "X", 2000.0, 50.0, 25.0),
        ("no_state", 202401, "NO", "VILA", "ZUR", "X", 2000.0, 3.0, 24.0),
        ("zipped", 202505, "NO", "VILA", "ZUR", "X", 2000.0, 3.0, 25.0),
    ]


def _generate_intake_tables(rng):
    downloads = {
        **FILES,
        **dict.fromkeys([*DATASETS, "same", "reverted"], FILES["latin"]),
    }
    url = "https://data.example/newest"
    earlier = POLLED_AT - timedelta(days=3)
    responses, files = [], []
    for index, (dataset, (file_format, content)) in enumerate(downloads.items()):
        name = RESOURCE_NAMES[index % len(RESOURCE_NAMES)]
        body = make_catalog_body(
            {"url": "https://data.example/undated", "format": "CSV"},
            {
                "url": url,
                "format": "CSV",
                "created": "31/01/2020",
                "name": name,
                "x": {"a": [1]},
            },
            {
                "url": "https://data.example/tie",
                "format": "PDF",
                "created": "31/01/2020",
            },
            {"url": url, "format": "CSV", "created": "2025-01-01"},
            {"url": "", "format": "CSV", "created": "9999"},
        )
        responses += [
            (dataset, POLLED_AT, None),
            (dataset, POLLED_AT, body),
            (dataset, earlier, body),
        ]
        files += [
            (dataset, url, "CSV", POLLED_AT, b"superseded"),
            (dataset, url, file_format, POLLED_AT, content),
        ]
    responses += [
        (f"bad_{index}", POLLED_AT, body) for index, body in enumerate(INVALID_BODIES)
    ]
    responses.append(
        ("absent", POLLED_AT, make_catalog_body({"url": url, "format": "CSV"}))
    )
    for file_format, content in rng.choices(list(FILES.values()), k=40):
        landed_at = earlier - timedelta(days=rng.randrange(20))
        files.append(("main", url, file_format, landed_at, content))

    md5 = hashlib.md5(FILES["latin"][1]).hexdigest()
    hashes = [
        ("same", POLLED_AT, md5 + "\n"),
        ("same", earlier, "0" * 32),
        ("reverted", utc("2999-01-01"), md5),
        ("reverted", utc("2999-01-01"), "0" * 32),
        ("utf8", earlier, hashlib.md5(b"superseded").hexdigest()),
        ("retired", earlier, md5),
    ]
    tables = {
        "catalog_responses": responses,
        "landed_files": files,
        "hash_ledger": hashes,
    }
    return {
        name: [(row_id, *row) for row_id, row in enumerate(rows)]
        for name, rows in tables.items()
    }
