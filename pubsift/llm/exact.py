"""Exact deduplication of a stream of texts with keyed state on disk.

For every digest the state keeps, without expiry, the identifier and the place
of the content that came first.  Contents are written once per batch of rows to
files in a shared folder.  A later text with a known digest is a hit: both
contents are read back and compared byte by byte before the text counts as a copy.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Callable, Iterator
from uuid import uuid4

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

# State in RocksDB.  A deployment has many stores, most of them small, so none reserves disk space ahead.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
MEMBERS = "digest string, id string, copies bigint"
# A place names a file of contents, where the content starts and how long it is there.
ARRIVED = f"slot bigint, {MEMBERS}, place string"
KNOWN = f"{MEMBERS}, place string, first_place string"


def sha256(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def text_digest(text: Column) -> Column:
    """SHA-256 in hexadecimal of the UTF-8 text with A-Z lower-cased; NULL counts as empty."""

    @arrow_udf("string")
    def digested(texts: pa.Array) -> pa.Array:
        return pa.array([sha256((t.as_py() or b"").lower()) for t in texts], pa.string())

    return digested(F.encode(text, "UTF-8"))


def read_content(shared: FileSystem, folder: str, place: str) -> bytes:
    file, start, size = place.split(":")
    with shared.open_input_file(f"{folder}/{file}") as stored:
        stored.seek(int(start))
        return zlib.decompress(stored.read(int(size)))


def start_deduplication(
    texts: DataFrame, folder: str, slots: int, doc_id: str = "doc_id", text: str = "text", digest: Callable[[bytes], str] = sha256
) -> StreamingQuery:
    """Take in all that the stream ``texts`` has now, then stop.

    Texts are equal if they are identical once A-Z is lower-cased.  State,
    contents and group members stay below ``folder``: started again on the same
    folder, the query goes on with what landed since.  :func:`text_groups` reads
    the result.  Digests share the keys of the state: ``slots`` is how many keys
    there are, about one per 500 texts expected in all, and must not change for
    one folder.  Two different texts with one digest end the query with an
    error, as no answer would be right.
    """
    spark = texts.sparkSession

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, root = FileSystem.from_uri(f"{folder}/contents")
        shared.create_dir(root)
        for batch in batches:
            # Copies in one batch become one row, so a very frequent text stays small.
            seen: dict[str, list] = {}
            file, end = uuid4().hex, 0
            with shared.open_output_stream(f"{root}/{file}", compression=None) as out:
                for name, content in zip(batch["id"], batch["text"]):
                    plain = (content.as_py() or b"").lower()
                    key = digest(plain)
                    if key in seen:
                        same_bytes(plain, seen[key][-1])
                        seen[key][1] += 1
                        seen[key][0] = max((i for i in (seen[key][0], name.as_py()) if i is not None), default=None)
                    else:
                        packed = zlib.compress(plain, 1)
                        out.write(packed)
                        seen[key] = [name.as_py(), 1, f"{file}:{end}:{len(packed)}", plain]
                        end += len(packed)
            ids, copies, places, _ = zip(*seen.values())
            slot = [zlib.crc32(key.encode()) % slots for key in seen]
            named = pa.array([None if i is None else str(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*map(pa.array, (slot, list(seen))), named, *map(pa.array, (copies, places))], ["slot", "digest", "id", "copies", "place"])

    def remember(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        # Identifier and place of the first text with each digest.
        known = json.loads(state.get[0]) if state.exists else {}
        for rows in frames:
            firsts = [known.setdefault(*new)[1] for new in zip(rows["digest"], zip(rows["id"], rows["place"]))]
            yield rows.drop(columns="slot").assign(first_place=firsts)
        state.update((json.dumps(known),))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, root = FileSystem.from_uri(f"{folder}/contents")
        for batch in batches:
            known, content = None, b""
            for first, own in sorted(zip(batch["first_place"].to_pylist(), batch["place"].to_pylist())):
                if first != own:
                    if known != first:
                        known, content = first, read_content(shared, root, first)
                    same_bytes(content, read_content(shared, root, own))
            yield batch.select(["digest", "id", "copies"])

    def confirm(arrived: DataFrame, number: int) -> None:
        # Dealt by place, so the copies of one text are compared in many tasks.
        checked = arrived.repartition("place").mapInArrow(compare, MEMBERS)
        checked.write.mode("overwrite").parquet(f"{folder}/members/batch={number}")

    spark.createDataFrame([], MEMBERS).write.mode("ignore").parquet(f"{folder}/members/batch=-1")
    stored = texts.select(F.col(doc_id).alias("id"), F.encode(text, "UTF-8").alias("text")).mapInArrow(store, ARRIVED)
    known = stored.groupBy("slot").applyInPandasWithState(remember, KNOWN, "known string", "append", "NoTimeout")
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        return known.writeStream.foreachBatch(confirm).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def same_bytes(one: bytes, other: bytes) -> None:
    if one != other:
        raise ValueError("two different texts have the same digest")


def text_groups(spark: SparkSession, folder: str, id_type: str) -> DataFrame:
    """``digest``, ``keep_id`` (the largest id) and ``group_size`` of each distinct text taken in so far."""
    members = spark.read.schema(MEMBERS).parquet(f"{folder}/members")
    return members.groupBy("digest").agg(F.max(F.col("id").cast(id_type)).alias("keep_id"), F.sum("copies").alias("group_size"))


def mark_copies(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id, ``keep_id``, ``group_size``, whether it is ``kept``, and ``digest``.

    A row with a NULL id is kept only if its whole group has none.  Rows that
    repeat the kept id and its text are all kept: nothing tells them apart.
    """
    named = docs.select(F.col(doc_id).alias("id"), text_digest(F.col(text)).alias("digest"))
    kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    return named.join(groups, "digest").select(F.col("id").alias(doc_id), "keep_id", "group_size", kept, "digest")
