"""Byte-level BPE encoding and decoding of whole texts, long ones in chunks.

A long text is cut into windows that overlap.  Each window is pre-tokenised on
its own, starting wherever the cut fell.  As soon as two neighbouring windows
agree on a pre-token boundary, they agree on all that follow, so the text can
be divided there: the pieces are encoded independently and their ids are
joined.  The first window starts at the text's own start, hence every later
one is right from its seam on.  A text with an overlap in which no boundary is
shared (a run of letters longer than the overlap) is encoded as a whole.

Decoding looks up the bytes of each id and concatenates them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.llm.words import slices_by_bytes
from claimlake.operators.joins import attach_by_key
from claimlake.sources.files import checkpoint_table
from claimlake.sources.tables import read_table

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Characters after which a long text is cut, and by which its windows overlap.
CHUNK, OVERLAP = 1 << 15, 1 << 10
#: The same pattern for the regex module, whose \s also holds four control characters.
PRE_TOKEN = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _encoding(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(content), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(content: bytes) -> pa.Array:
    ranks = _ranks(content)
    table: list[bytes] = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """The rank file's content (under 1 MB), which tasks get with their code.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _encode_batches(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """Replaces ``_text`` by ``ids``, in slices of about 1 MB of text; NULL counts as empty."""
    encoding = _encoding(ranks)
    for part in (p for batch in batches for p in slices_by_bytes(batch, "_text")):
        own = [c for c in part.schema.names if c != "_text"]
        found = [encoding.encode_to_numpy(t or "", disallowed_special=()) for t in part["_text"].to_pylist()]
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([*[part[c] for c in own], ids], [*own, "ids"])


def _encoded(texts: DataFrame, ranks: bytes) -> DataFrame:
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "_text")
    return texts.mapInArrow(lambda batches: _encode_batches(batches, ranks), f"{kinds}, ids array<int>")


def window_boundaries(text: str, chunk: int, overlap: int) -> tuple[list[int], list[int]]:
    """Pre-token boundaries of a window in its first and in its last ``overlap`` characters.

    The second list counts from the start of the next window.  Boundaries that
    text beyond the window could move are left out, and so are those after
    white space, since a piece that ended there would see less of it.
    """
    first, last = [0], []
    for found in PRE_TOKEN.finditer(text):
        end = found.end()
        if end + 2 > len(text) or text[end - 1].isspace():
            continue
        if end < overlap:
            first.append(end)
        if end >= chunk:
            last.append(end - chunk)
    return first, last


def _windows(long_texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(``_row``, ``_at``, ``_text``, ``_first``, ``_last``): overlapping windows, dealt out evenly."""
    cut = (
        long_texts.withColumn("_at", F.explode(F.sequence(F.lit(0), F.length("_text") - 1, F.lit(chunk))))
        .select("_row", "_at", F.substring("_text", F.col("_at") + 1, F.lit(chunk + overlap)).alias("_text"))
        .repartition("_row", "_at")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_boundaries(t, chunk, overlap) for t in batch["_text"].to_pylist()]
            ends = [pa.array([f[k] for f in found], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *ends], [*batch.schema.names, "_first", "_last"])

    return cut.mapInArrow(run, "_row bigint, _at int, _text string, _first array<int>, _last array<int>")


def _encode_long(docs: DataFrame, ranks: bytes, chunk: int, overlap: int) -> tuple[DataFrame, DataFrame]:
    """The (``_id``, ``_text``) rows to encode as a whole, and (``_id``, ``ids``) of those encoded in pieces."""
    is_long = F.coalesce(F.length("_text") > chunk + overlap, F.lit(False))
    # Saved, so that a row keeps its number when a task is run again.
    long_texts = checkpoint_table(docs.where(is_long).withColumn("_row", F.monotonically_increasing_id()))
    windows = checkpoint_table(_windows(long_texts, chunk, overlap))
    in_order = Window.partitionBy("_row").orderBy("_at")
    shared = F.array_min(F.array_intersect("_first", F.lag("_last").over(in_order)))
    seams = windows.select("_row", "_at", F.when(F.col("_at") == 0, 0).otherwise(shared).alias("_from"))
    seams = checkpoint_table(
        seams.withColumns(
            {
                "_to": F.lead("_from").over(in_order) + chunk,
                "_whole": F.max(F.col("_from").isNull()).over(Window.partitionBy("_row")),
            }
        )
    )
    pieces = attach_by_key(windows.select("_row", "_at", "_text"), seams.where("NOT _whole"), ["_row", "_at"], "inner")
    piece = F.substring("_text", F.col("_from") + 1, F.coalesce("_to", F.length("_text")) - F.col("_from"))
    joined = (
        _encoded(pieces.select("_row", "_at", piece.alias("_text")), ranks)
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.struct("_at", "ids"))).alias("_pieces"))
        .select("_row", F.flatten("_pieces.ids").alias("ids"))
    )
    in_pieces = long_texts.select("_row", "_id").join(joined, "_row").select("_id", "ids")
    unsplit = attach_by_key(long_texts, seams.where("_whole").select("_row").distinct(), ["_row"], "left_semi")
    return docs.where(~is_long).union(unsplit.select("_id", "_text")), in_pieces


def encode_texts(
    docs: DataFrame,
    ranks: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """(``id_column``, ``ids``) for every row, as one call over the whole text would encode it.

    A NULL or empty text has no ids.  Rows may repeat ids, or have none.
    """
    docs = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    whole, in_pieces = _encode_long(docs, ranks, chunk, overlap)
    return _encoded(whole, ranks).union(in_pieces).withColumnRenamed("_id", id_column)


def decode_ids(ids: pa.ListArray, ranks: bytes) -> pa.Array:
    """The bytes of each list of ids."""
    spelled = _token_bytes(ranks).take(ids.flatten())
    ends = np.frombuffer(spelled.buffers()[1], np.int32, len(spelled) + 1, spelled.offset * 4)
    starts = ids.offsets.to_numpy(zero_copy_only=False)
    offsets = ends[starts - starts[0]]
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), spelled.buffers()[2]])


def decode_texts(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that the ``ids`` of each row stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                yield part.append_column("decoded", decode_ids(part["ids"], ranks))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{kinds}, decoded binary")


def _slices_by_ids(batch: pa.RecordBatch, most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``most`` ids each; a longer row is a slice of its own."""
    if batch.num_rows == 0:
        return
    sizes = np.diff(batch["ids"].offsets.to_numpy(zero_copy_only=False)).astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // most, prepend=-1))
    for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def _digest_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """(``_id``, ``ids``) batches to the columns of ``encoded_with_digests``."""
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * keep_ids]
    for part in (p for batch in batches for p in _slices_by_ids(batch)):
        ids = part["ids"]
        ends = ids.offsets.to_numpy(zero_copy_only=False)
        flat = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
        spans = zip(ends[:-1] - ends[0], ends[1:] - ends[0], strict=True)
        columns = [
            part["_id"],
            pa.array(np.diff(ends), pa.int64()),
            pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in spans], pa.string()),
            pa.array([hashlib.sha256(d.as_buffer()).hexdigest() for d in decode_ids(ids, ranks)], pa.string()),
        ]
        yield pa.RecordBatch.from_arrays([*columns, *[ids] * keep_ids], names)


def encoded_with_digests(docs: DataFrame, ranks: bytes | None = None, keep_ids: bool = True) -> DataFrame:
    """Encodes every text and decodes the ids again.

    Gives the number of ids, the digest of the ids as little-endian unsigned
    32-bit integers, the digest of the decoded bytes, and the ids themselves
    unless ``keep_ids`` is false.
    """
    ranks = ranks or read_ranks()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    whole, in_pieces = _encode_long(docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text")), ranks, CHUNK, OVERLAP)
    # One Python worker per task encodes, decodes and digests, so that ids do not pass between two.
    digested = whole.mapInArrow(lambda batches: _digest_batches(_encode_batches(batches, ranks), ranks, keep_ids), schema)
    return digested.union(in_pieces.mapInArrow(lambda batches: _digest_batches(batches, ranks, keep_ids), schema))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    return encoded_with_digests(read_table(spark, root, "documents"), keep_ids=False)
