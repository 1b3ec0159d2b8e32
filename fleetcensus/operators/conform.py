"""Transform raw source columns into Silver rows.

The ``with_*`` steps are row-wise transformations of any DataFrame. The operators built from them
run each step on a column's distinct values only, and join the results back to the rows.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetcensus.functions.months import year_of
from fleetcensus.functions.numbers import parse_number
from fleetcensus.functions.text import fill_missing_text, repair_encoding, standardize
from fleetcensus.operators.dictionary import (
    Step,
    apply_per_distinct_value,
    count_by_key_sets,
)
from fleetcensus.operators.makers import MakerRules, model_name
from fleetcensus.operators.skew import join_lookup
from fleetcensus.operators.states import StateLookup
from fleetcensus.operators.structure import (
    enforce_schema,
    non_null_bitmask,
    has_non_null_cell,
    describe_structure_from_bitmasks,
)
from fleetcensus.schemas import (
    RAW_CELLS,
    SNAPSHOT_KEY,
    SNAPSHOTS,
    SOURCE_COLUMNS,
    Schema,
)
from fleetcensus.session import run_concurrently
from fleetcensus.workspace import checkpoint

TEXT_CELLS = ("uf", "municipio", "marca_modelo")
NUMBER_CELLS = ("ano_fabricacao", "quantidade_veiculos")


@dataclass(frozen=True)
class Dimensions:
    """The validated state lookup and maker rules used to conform rows."""

    states: StateLookup
    makers: MakerRules

    @classmethod
    def load(cls, state_lookup: DataFrame, maker_rules: DataFrame) -> "Dimensions":
        """Load and validate both tables, so invalid data fails a job before it writes anything."""
        loaders = partial(StateLookup.load, state_lookup), partial(
            MakerRules.load, maker_rules
        )
        return cls(*run_concurrently(state_lookup.sparkSession, loaders))


@dataclass(frozen=True)
class Census:
    """A profile of raw lines: snapshot ``structure`` and per-column value counts (``spellings``).

    It can be reused to conform any subset of those lines, with any rules.
    """

    structure: DataFrame
    spellings: Mapping[str, DataFrame]

    @classmethod
    def of(cls, raw_lines: DataFrame) -> "Census":
        """Profile the raw lines in a single pass."""
        columns = list(SOURCE_COLUMNS.values())
        source_df = source_cells(
            raw_lines.withColumn("filled_cells", non_null_bitmask())
        )
        bitmask_counts, *value_counts = count_by_key_sets(
            source_df.withColumns(
                {column: fill_missing_text(column) for column in columns}
            ),
            [*SNAPSHOT_KEY, "filled_cells"],
            *([column] for column in columns),
        )
        return cls(
            describe_structure_from_bitmasks(bitmask_counts),
            dict(zip(columns, value_counts)),
        )


def with_standard_text(rows: DataFrame, cell: str) -> DataFrame:
    """Standardise a text column, replacing null with ``NAN``."""
    return rows.withColumn(cell, standardize(fill_missing_text(cell)))


def with_number(rows: DataFrame, cell: str) -> DataFrame:
    """Parse a column as a number. Invalid values become null and their rows are kept."""
    return rows.withColumn(cell, parse_number(col(cell)))


def with_clean_cells(
    rows: DataFrame, texts: Iterable[str], numbers: Iterable[str]
) -> DataFrame:
    """Apply the :func:`clean_cells` steps row by row, for inputs too small to justify lookups."""
    for step in _cleaning_steps(texts, numbers).values():
        rows = step(rows)
    return rows


def with_maker(rows: DataFrame, rules: MakerRules) -> DataFrame:
    """Standardise ``marca_modelo`` and add the last match's ``rule_order`` and ``montadora``."""
    rule_index = col("_winner")
    return (
        with_standard_text(rows, "marca_modelo")
        .withColumn("_winner", rules.winner(col("marca_modelo")))
        .withColumns(
            {
                "rule_order": rules.order_of(rule_index),
                "montadora": rules.maker_of(rule_index),
            }
        )
        .drop("_winner")
    )


def with_maker_and_model(rows: DataFrame, rules: MakerRules) -> DataFrame:
    """Replace ``marca_modelo`` with ``montadora`` and ``modelo``, both null if unclassified."""
    # Spark recompiles the removal pattern whenever the maker differs from the previous row's.
    sorted_df = with_maker(rows, rules).sortWithinPartitions("montadora")
    return sorted_df.withColumn("modelo", model_name("marca_modelo", "montadora")).drop(
        "marca_modelo", "rule_order"
    )


def with_age(rows: DataFrame) -> DataFrame:
    """Add the vehicle age as of the snapshot year. Negative and implausible ages are kept."""
    return rows.withColumn(
        "idade_veiculo", year_of(col("snapshot")) - col("ano_fabricacao")
    )


def drop_unclassified(rows: DataFrame) -> DataFrame:
    """Drop rows without a maker; they are excluded from all metrics."""
    return rows.filter(col("montadora").isNotNull())


def clean_cells(
    rows: DataFrame, texts: Iterable[str] = (), numbers: Iterable[str] = ()
) -> DataFrame:
    """Standardise text columns and parse numeric ones, so equivalent values compare equal."""
    return apply_per_distinct_value(rows, _cleaning_steps(texts, numbers))


def conform(
    cells: DataFrame,
    dimensions: Dimensions,
    keep: Schema | None = None,
    repair: bool = False,
    census: Census | None = None,
) -> DataFrame:
    """Conform rows that have a dataset, a snapshot and the five source columns as raw text.

    Unclassified rows are dropped; rows with an unknown state are kept with a null ``uf``. The
    result has the columns in ``keep``, the snapshot key and the seven Silver columns. With
    ``repair``, text incorrectly decoded as Latin-1 is repaired first.
    """
    steps = {
        "uf": dimensions.states.apply,
        "marca_modelo": partial(with_maker_and_model, rules=dimensions.makers),
        **_cleaning_steps(["municipio"], NUMBER_CELLS),
    }
    if repair:
        steps = {
            column: with_encoding_repair(column, step) for column, step in steps.items()
        }
    cleaned_df = apply_per_distinct_value(cells, steps, census and census.spellings)
    silver_df = with_age(drop_unclassified(cleaned_df))
    return enforce_schema(silver_df, {**(keep or {}), **SNAPSHOTS})


def with_encoding_repair(cell: str, step: Step) -> Step:
    """Wrap a step so that it repairs its column's encoding first."""
    return lambda rows: step(rows.withColumn(cell, repair_encoding(col(cell))))


def source_cells(raw_lines: DataFrame) -> DataFrame:
    """Rename the required columns of loaded raw lines to the five source column names."""
    return raw_lines.withColumnsRenamed(
        {header.lower(): name for header, name in SOURCE_COLUMNS.items()}
    )


def conform_lines(
    raw_lines: DataFrame,
    dimensions: Dimensions,
    keep: Schema | None = None,
    census: Census | None = None,
) -> DataFrame:
    """Conform loaded raw lines, dropping empty and unclassified ones."""
    source_df = source_cells(raw_lines.filter(has_non_null_cell(RAW_CELLS)))
    return conform(source_df, dimensions, keep, census=census)


def conform_snapshots(raw_lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Conform whole snapshots, rejecting those in which a required column is entirely null."""
    census = Census.of(raw_lines)
    rejected_snapshots = checkpoint(
        census.structure.filter("NOT complete").select(*SNAPSHOT_KEY)
    )
    silver_df = conform_lines(raw_lines, dimensions, census=census)
    return join_lookup(silver_df, rejected_snapshots, SNAPSHOT_KEY, "anti")


def _cleaning_steps(texts: Iterable[str], numbers: Iterable[str]) -> dict[str, Step]:
    return {
        **{column: partial(with_standard_text, cell=column) for column in texts},
        **{column: partial(with_number, cell=column) for column in numbers},
    }
