"""Store token ids in raw binary shards, with constant-time lookup by document id.

A store is a folder on any file system that PyArrow can access from the executors:

``shards/NNNNNNN.bin``
    Raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Read in file
    name order, the shards contain the documents sorted by ``doc_id``, each terminated by the end id.
``index/NNNNNNN.mph``
    A minimal perfect hash function over one partition of the document ids, followed by one
    ``INDEX_RECORD_DTYPE`` record per slot. The record's fingerprint distinguishes a stored id from
    an unknown id that hashes to the same slot.
``manifest.json``
    Written last, as the commit marker. A folder without it is not a valid store.

Tasks write to ``unfinished/`` and move each file into place once it is complete, so a lost executor
leaves no partial shards. Writes are idempotent: file contents depend only on the input, so a retried
task overwrites its file with the same bytes.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, octet_length

from fleetcensus.llm.arrays import counts_to_bounds, mix64, run_bounds, slice_by_cost
from fleetcensus.llm.perfect_hash import PerfectHash
from fleetcensus.llm.rows import partition_count, texts_by_id
from fleetcensus.llm.tokenizing import Encoder, Vocabulary
from fleetcensus.llm.words import text_chunks
from fleetcensus.workspace import checkpoint

# ``offset`` is a document's token offset within its shard; ``start`` is its global token offset.
INDEX_RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
    ]
)

KEYS_PER_INDEX_PART = 1 << 15

_LOCATION_FIELDS = ("start", "offset", "shard", "n_tokens")
_IDS_PER_BATCH = 1 << 20
_PART_SEED, _FINGERPRINT_SEED = 1, 2


@dataclass(frozen=True)
class TokenStore:
    """A committed token store. :meth:`open` and :meth:`get` do not require a Spark session."""

    folder: str
    id_type: str
    end_id: int
    documents: int
    index_parts: int

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        vocabulary: Vocabulary,
        folder: str,
        end_id: int,
        text_bytes_per_shard: int = 128 << 20,
    ) -> "TokenStore":
        """Tokenize each ``text`` and store it by ``doc_id``. ``folder`` must not already exist.

        Null or empty text is stored as just the end id. Long texts are never truncated or split
        across shards. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
        ``doc_id``, keeping the maximum text. Empty input produces an empty store. Other columns
        are ignored, regardless of name.
        """
        filesystem, root = fs.FileSystem.from_uri(folder)
        if filesystem.get_file_info(root).type != fs.FileType.NotFound:
            raise FileExistsError(folder)
        for subdir in ("shards", "index", "unfinished"):
            filesystem.create_dir(f"{root}/{subdir}")

        texts = texts_by_id(documents)
        num_docs, total_bytes = texts.agg(
            F.count("*"), F.sum(octet_length("text"))
        ).first()
        id_type = "<u2" if max(vocabulary.size - 1, end_id) < 1 << 16 else "<u4"
        store = cls(
            folder, id_type, end_id, num_docs, -(-num_docs // KEYS_PER_INDEX_PART)
        )
        num_shards = partition_count(
            texts.sparkSession, total_bytes or 0, text_bytes_per_shard
        )
        sorted_texts = texts.repartitionByRange(
            num_shards, "doc_id"
        ).sortWithinPartitions("doc_id")
        locations = sorted_texts.mapInArrow(
            lambda batches: _write_shard(folder, id_type, end_id, vocabulary, batches),
            "doc_id long, shard long, offset long, n_tokens long",
        )
        _write_index(folder, store.index_parts, checkpoint(locations))
        with _atomic_write(folder, "manifest.json") as manifest:
            fields = {
                name: value for name, value in vars(store).items() if name != "folder"
            }
            manifest.write(json.dumps(fields).encode())
        return store

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open an existing store from its manifest."""
        with _open_input_file(folder, "manifest.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store.

        Reads only one hash function (a few kilobytes), one index record and the token ids.
        """
        if not self.documents:
            return None
        key = np.array([doc_id], np.int64)
        with _open_input_file(
            self.folder, _index_name(_hash_partition(key, self.index_parts)[0])
        ) as index:
            slot = int(PerfectHash.read(index).slots(key)[0])
            if slot < 0:
                return None
            raw = index.read_at(
                INDEX_RECORD_DTYPE.itemsize,
                index.tell() + slot * INDEX_RECORD_DTYPE.itemsize,
            )
        record = np.frombuffer(raw, INDEX_RECORD_DTYPE)[0]
        if record["fingerprint"] != mix64(key, _FINGERPRINT_SEED)[0]:
            return None
        with _open_input_file(self.folder, _shard_name(record["shard"])) as shard:
            return _read_ids(shard, self.id_type, record["offset"], record["n_tokens"])

    def read(self, keys: DataFrame) -> DataFrame:
        """Look up each ``doc_id`` of ``keys`` in the index and fetch its tokens.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``shard`` and ``ids``
        as little-endian 32-bit integers. Null and unknown keys are dropped, and duplicate keys
        return a single row.
        """
        folder, id_type = self.folder, self.id_type
        lookup_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        locations = (
            _with_index_partition(
                lookup_keys.filter(lit(self.documents > 0)), self.index_parts
            )
            .groupBy("part")
            .applyInArrow(
                lambda table: _look_up_locations(folder, table),
                ", ".join(f"{name} long" for name in ("doc_id", *_LOCATION_FIELDS)),
            )
        )
        # Each tiny location row expands to a full document, so Spark must not coalesce by size.
        num_partitions = partition_count(
            keys.sparkSession, self.documents, KEYS_PER_INDEX_PART
        )
        return (
            locations.repartitionById(num_partitions, col("shard").cast("int"))
            .sortWithinPartitions("start")
            .mapInArrow(
                lambda batches: _fetch_tokens(folder, id_type, batches),
                "doc_id long, start long, n_tokens long, shard long, ids binary",
            )
        )


def _write_shard(
    folder, id_type, end_id, vocabulary, batches
) -> Iterator[pa.RecordBatch]:
    chunks = text_chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    encoder = Encoder(vocabulary.definition)
    tokens_written = 0
    with _atomic_write(folder, _shard_name(shard_id)) as sink:
        for chunk in chain([first_chunk], chunks):
            encoded = encoder.encode(chunk["text"])
            counts = encoded.tokens_per_text()
            sink.write(
                np.insert(encoded.ids(), np.cumsum(counts), end_id).astype(id_type)
            )
            offsets = tokens_written + counts_to_bounds(counts + 1)
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(counts), shard_id),
                    "offset": offsets[:-1],
                    "n_tokens": counts + 1,
                }
            )


def _write_index(folder: str, num_partitions: int, locations: DataFrame) -> None:
    def write_partition(table):
        keys = table["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        records = np.empty(len(keys), INDEX_RECORD_DTYPE)
        slots = perfect_hash.slots(keys)
        records["fingerprint"][slots] = mix64(keys, _FINGERPRINT_SEED)
        for name in _LOCATION_FIELDS:
            records[name][slots] = table[name].to_numpy()
        with _atomic_write(folder, _index_name(table["part"][0].as_py())) as sink:
            sink.write(perfect_hash.to_bytes() + records.tobytes())
        return pa.table({"keys": [len(keys)]})

    running_total = F.sum("tokens").over(Window.orderBy("shard"))
    shard_starts = (
        locations.groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("shard", (running_total - col("tokens")).alias("before"))
    )
    entries = locations.join(shard_starts, "shard").withColumn(
        "start", expr("before + offset")
    )
    key_counts = (
        _with_index_partition(entries, num_partitions)
        .groupBy("part")
        .applyInArrow(write_partition, "keys long")
    )
    key_counts.write.format("noop").mode("append").save()


def _with_index_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    @arrow_udf("long")
    def assign_partition(keys: pa.Array) -> pa.Array:
        return pa.array(_hash_partition(keys.to_numpy(), num_partitions))

    return df.withColumn("part", assign_partition("doc_id"))


def _look_up_locations(folder: str, lookup_keys: pa.Table) -> pa.Table:
    keys = lookup_keys["doc_id"].to_numpy()
    with _open_input_file(folder, _index_name(lookup_keys["part"][0].as_py())) as index:
        slots = PerfectHash.read(index).slots(keys)
        records = np.frombuffer(index.read(), INDEX_RECORD_DTYPE)[slots]
    found = records["fingerprint"] == mix64(keys, _FINGERPRINT_SEED)
    locations = {
        name: records[name][found].astype(np.int64) for name in _LOCATION_FIELDS
    }
    return pa.table({"doc_id": keys[found], **locations})


def _fetch_tokens(folder, id_type, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for locations in slice_by_cost(
            batch, batch["n_tokens"].to_numpy(), _IDS_PER_BATCH
        ):
            _, offsets, shard_ids, counts = (
                locations[name].to_numpy() for name in _LOCATION_FIELDS
            )
            payloads = []
            for start, end in pairwise(run_bounds(shard_ids)):
                with _open_input_file(folder, _shard_name(shard_ids[start])) as shard:
                    for offset, count in zip(offsets[start:end], counts[start:end]):
                        ids = _read_ids(shard, id_type, offset, count)
                        payloads.append(ids.astype("<u4").tobytes())
            metadata = locations.select(["doc_id", "start", "n_tokens", "shard"])
            yield metadata.append_column("ids", pa.array(payloads, pa.binary()))


def _read_ids(
    shard: pa.NativeFile, id_type: str, offset: int, count: int
) -> np.ndarray:
    itemsize = np.dtype(id_type).itemsize
    return np.frombuffer(
        shard.read_at(itemsize * int(count), itemsize * int(offset)), id_type, count
    )


def _hash_partition(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    return (mix64(keys, _PART_SEED) % np.uint64(num_partitions)).astype(np.int64)


def _shard_name(shard_id: int) -> str:
    return f"shards/{shard_id:07d}.bin"


def _index_name(partition_id: int) -> str:
    return f"index/{partition_id:07d}.mph"


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, root = fs.FileSystem.from_uri(folder)
    return filesystem.open_input_file(f"{root}/{name}")


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    staging_path = f"{root}/unfinished/{uuid.uuid4().hex}"
    with filesystem.open_output_stream(staging_path, compression=None) as sink:
        yield sink
    filesystem.move(staging_path, f"{root}/{name}")
