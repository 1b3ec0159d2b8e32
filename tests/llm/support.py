"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

import random
import re

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "size",
    "spans",
    "label",
    "family",
    "rank",
    "part",
    "blob",
    "a.b",
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, length, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def mutate_words(original, seed, num_edits):
    """Return a copy with words randomly replaced, inserted or deleted."""
    rng, result = random.Random(seed), list(original)
    for i in range(num_edits):
        position = rng.randrange(len(result))
        result[position : position + rng.randint(0, 1)] = [
            f"e{seed}x{i}"
        ] * rng.randint(0, 1)
    return result


def make_edge_case_rows():
    """Return rows with null, blank, very long and non-ASCII texts, a null id and duplicate ids."""
    return [
        (-1, None),
        (-2, None),
        (-3, ""),
        (-4, " \t\r\n\x0b\x0c "),
        (-5, "ünï cödé 😀 \x00 nul  x" + "y" * 200),
        (-6, " ".join(generate_words("long", 60_000))),
        (-7, "the same row twice"),
        (-7, "the same row twice"),
        (-8, "one id"),
        (-8, "with two texts"),
        (-8, None),
        (None, "a text without an id"),
    ]


def texts_by_id(rows):
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


def with_conflicting_columns(df):
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def table(spark, rows, schema, partitions=3):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema))
    return with_conflicting_columns(df.repartition(partitions))


def documents(spark, rows, partitions=3):
    return table(spark, rows, DOCUMENTS_SCHEMA, partitions)


def create_embeddings_df(spark, rows, partitions=3):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return table(spark, rows, schema, partitions)


def make_invalid_embeddings(dimension):
    prefix = [1.0] * (dimension - 1)
    invalid = [
        None,
        [],
        prefix,
        [0.0] * dimension,
        [*prefix, None],
        [*prefix, np.nan],
        [*prefix, -np.inf],
    ]
    return [
        *((-20 * (n + 1), vector) for n, vector in enumerate(invalid)),
        (None, [*prefix, 1.0]),
    ]


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def run_reference_sql(folder, query):
    """Run a DuckDB query on the folder's documents and key the rows as ``collect_by_id`` does."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        rows = connection.sql(query).to_arrow_table().to_pylist()
    return {row.pop("doc_id"): row for row in rows}


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop(key): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
