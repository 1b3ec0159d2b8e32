"""Reference implementations of the queries in DuckDB SQL, used to verify results in tests.

Statements read the input tables as views. A statement can also reference any other statement in
this folder by name; these dependencies are prepended as common table expressions (CTEs).
"""

import re
import unicodedata
from importlib.resources import files
from itertools import chain

# Code points that the SQL can normalize: alphabets, common symbols and full-width forms.
_FOLDED_CODE_POINTS = (range(0x80, 0x2200), range(0xFF00, 0xFF5F))


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained SELECT that includes its dependencies as CTEs."""
    *dependencies, target = _resolve_dependencies(name).items()
    ctes = "".join(
        f"{table} AS MATERIALIZED (\n{sql}),\n" for table, sql in dependencies
    )
    return f"WITH {ctes}{name} AS (\n{target[1]})\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if "$folds" in sql:
        sql = sql.replace("$folds", _build_unicode_folds())
    resolved = {}
    for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if table not in resolved and has_statement(table):
            resolved |= _resolve_dependencies(table)
    return resolved | {name: sql}


def _build_unicode_folds() -> str:
    """Build SQL rows mapping code points to their NFKD form without combining marks.

    DuckDB has no NFKD support. Unchanged code points are omitted.
    """
    rows = []
    for code_point in chain(*_FOLDED_CODE_POINTS):
        decomposed = unicodedata.normalize("NFKD", chr(code_point))
        normalized = [
            ord(char) for char in decomposed if not unicodedata.combining(char)
        ]
        if normalized != [code_point]:
            rows.append(f"({code_point}, {normalized})")
    return ", ".join(rows)
