"""Token ids in compact binary files: frequent ids take one byte, the rest two or more.

Ids are replaced by their rank of frequency over all documents.  A rank is
written in as few whole bytes as it needs; how many that are stands apart, in
control bytes of four two-bit codes.  A reader therefore looks the lengths of
four ranks up at once, and decodes a block with array operations alone.

A file is a run of blocks, each with a header of three 64-bit numbers (documents,
ids, data bytes), the documents' ids and numbers of tokens, the control bytes
and the data bytes, all little-endian.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlake.llm.shared_files import new_part, opened
from claimlake.llm.words import slices_by_bytes
from claimlake.operators.joins import attach_by_key
from claimlake.sources.files import checkpoint_table, saved_table
from claimlake.sources.tables import read_table
from claimlake.workdir import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
#: Stands for a missing document id in the files.
NO_ID = -(2**63)
#: The bytes that each of the four ranks of a control byte takes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer file (under 2 MB), which tasks get with their code.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _tokenizer(content: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(maxsize=1)
def _token_sizes(content: str) -> np.ndarray:
    """The bytes that each id stands for; a byte-level token has one character per byte."""
    vocabulary = _tokenizer(content).get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        sizes[number] = len(token)
    return sizes


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before ASCII white space that follows any other character, and each text's first unit.

    The byte-level pattern never joins the two, so units are encoded alone.
    There is no cut after control characters and white space outside ASCII.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    space = (data == 32) | ((data >= 9) & (data <= 13))
    cut = np.zeros(len(data) + 1, bool)
    last = np.flatnonzero((data[:-1] > 32) & (data[:-1] != 127) & space[1:])
    # The characters not to cut after, by their last bytes in UTF-8.
    byte, before, first = data[last], data[last - 1], data[last - 2]
    blank = (before == 0xC2) & (byte <= 0xA0) | np.isin(before, (0x80, 0x81, 0x9A)) & np.isin(first, (0xE1, 0xE2, 0xE3))
    cut[last[(byte < 128) | ~blank] + 1] = True
    cut[ends - ends[0]] = True
    cuts = np.flatnonzero(cut)
    offsets = pa.py_buffer(cuts.astype(np.int32))
    return pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, offsets, pa.py_buffer(data)]), np.searchsorted(
        cuts, ends - ends[0]
    )


def encode_batch(texts: pa.Array, content: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts``, each text closed by ``end_id``, and the number of ids of each.

    Words repeat, so only the distinct units of a batch that none of the
    batches shortly before it had are given to the tokenizer.  NULL counts as
    empty.
    """
    units, firsts = _units(pc.fill_null(texts, ""))
    coded = units.dictionary_encode()
    lists = _known_units(content).encode(coded.dictionary)
    ids = lists.take(coded.indices).flatten().to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)[coded.indices.to_numpy(zero_copy_only=False)]
    before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[firsts]
    return np.insert(ids, before[1:], end_id), np.diff(before) + 1


class KnownUnits:
    """The ids of units met before, in ``most_bytes`` at most; beyond that the memory starts anew."""

    def __init__(self, content: str, most_bytes: int = 16 << 20):
        self.content, self.most_bytes = content, most_bytes
        self._forget()

    def _forget(self) -> None:
        self.units, self.lists = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def encode(self, units: pa.Array) -> pa.ListArray:
        """The ids of each of the distinct ``units``."""
        places = pc.index_in(units, value_set=self.units)
        new = units.filter(places.is_null())
        found = _encode_units(new, self.content)
        at = pc.fill_null(places, 0).to_numpy(zero_copy_only=False).copy()
        at[places.is_null().to_numpy(zero_copy_only=False)] = len(self.units) + np.arange(len(new))
        both = pa.concat_arrays([self.lists, found])
        if self.units.nbytes + new.nbytes + both.nbytes <= self.most_bytes:
            self.units, self.lists = pa.concat_arrays([self.units, new]), both
        else:
            self._forget()
        return both.take(pa.array(at))


@lru_cache(maxsize=1)
def _known_units(content: str) -> KnownUnits:
    return KnownUnits(content)


def _encode_units(units: pa.Array, content: str, run_bytes: int = 1 << 16) -> pa.ListArray:
    """The ids of each unit.

    Units that begin with white space and end with another character may stand
    behind one another in any order, so many are encoded in one call; the bytes
    of the ids tell where each unit ends.  Others are encoded alone.
    """
    if len(units) == 0:
        return pa.array([], pa.list_(pa.int32()))
    tokenizer, token_sizes = _tokenizer(content), _token_sizes(content)
    joins = pc.match_substring_regex(units, r"(?s)^[\x09-\x0D\x20].*[^\x00-\x20\x7F-\x{A0}\pZ]$")
    joins = joins.to_numpy(zero_copy_only=False)
    sizes = pc.binary_length(units).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.where(joins, np.cumsum(sizes * joins) // run_bytes, -1 - np.arange(len(units)))
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[order], prepend=np.iinfo(np.int64).min))
    arranged = units.take(pa.array(order)).to_pylist()
    runs = ["".join(arranged[a:b]) for a, b in zip(starts, [*starts[1:], len(units)], strict=True)]
    found = [np.empty(0, np.int64)]
    for k in range(0, len(runs), 32):
        found += [np.array(e.ids, np.int64) for e in tokenizer.encode_batch_fast(runs[k : k + 32], add_special_tokens=False)]
    ids = np.concatenate(found)
    # Where the bytes of the ids reach the end of a unit, its ids end.
    ends = np.searchsorted(np.cumsum(token_sizes[ids]), np.cumsum(sizes[order])) + 1
    offsets = np.concatenate([[0], np.where(np.cumsum(sizes[order]) > 0, ends, 0)]).astype(np.int32)
    back = np.empty(len(units), np.int64)
    back[order] = np.arange(len(units))
    return pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))).take(pa.array(back))


def pack(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of the ranks."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.append(extra, np.zeros(-len(ranks) % 4, np.uint8)).reshape(-1, 4)
    control = (codes << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control, ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ranks again, by table lookup of their lengths."""
    lengths = LENGTHS[control].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    ranks = data[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def write_block(stream: BinaryIO, names: np.ndarray, sizes: np.ndarray, ranks: np.ndarray) -> None:
    control, data = pack(ranks)
    header = np.array([len(sizes), len(ranks), len(data)], "<i8")
    for part in (header, names.astype("<i8"), sizes.astype("<i8"), control, data):
        stream.write(part.tobytes())


def read_blocks(stream: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(documents' ids, their numbers of tokens, all ranks) of one block after the other."""
    while header := stream.read(24):
        documents, count, size = np.frombuffer(header, "<i8").tolist()
        names, sizes = (np.frombuffer(stream.read(8 * documents), "<i8") for _ in range(2))
        control = np.frombuffer(stream.read(-(-count // 4)), np.uint8)
        yield names, sizes, unpack(control, np.frombuffer(stream.read(size), np.uint8), count)


def narrowest(vocabulary: int) -> np.dtype:
    """The little-endian numbers that hold all ids in the least room."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def packed_ids(ids: np.ndarray, sizes: np.ndarray, kind: np.dtype | str = "<u4") -> pa.Array:
    """The ids of each document as one binary value of little-endian numbers."""
    kind = np.dtype(kind)
    offsets = np.concatenate([[0], kind.itemsize * np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(kind))])


def unpacked_ids(packed: pa.Array, kind: np.dtype | str = "<u4") -> tuple[np.ndarray, np.ndarray]:
    """All ids, and the number of ids of each document."""
    kind = np.dtype(kind)
    ends = np.frombuffer(packed.buffers()[1], np.int32, len(packed) + 1, packed.offset * 4)
    data = memoryview(packed.buffers()[2] or b"")[ends[0] : ends[-1]]
    return np.frombuffer(data, kind), np.diff(ends) // kind.itemsize


def slices_by_ids(batch: pa.RecordBatch, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of documents with about ``most`` bytes of ids each, to bound the arrays made from them.

    A longer document is a slice of its own.
    """
    sizes = pc.binary_length(batch["ids"]).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // most, prepend=-1))
    for a, b in zip(starts, np.append(starts, batch.num_rows)[1:], strict=True):
        yield batch.slice(a, b - a)


def encode_documents(docs: DataFrame, content: str, end_id: int = 2) -> tuple[DataFrame, DataFrame]:
    """The ids of every text, closed by ``end_id``, and how often each id occurs.

    The first table has ``doc_id``, ``row`` (a number of its own) and ``ids``, one
    binary value of the ``narrowest`` numbers, which Spark moves as plain bytes.
    The second has ``id`` and ``n``, several rows for an id.  Each task counts what it encodes, so
    texts and ids are passed through once.
    """
    size = max(Tokenizer.from_str(content).get_vocab_size(), end_id + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in slices_by_bytes(batch, "text", 2 << 20):
                ids, sizes = encode_batch(part["text"], content, end_id)
                total += np.bincount(ids, minlength=size)
                none = pa.nulls(part.num_rows, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], packed_ids(ids, sizes, narrowest(size)), none], ["doc_id", "ids", "counts"])
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([total], pa.list_(pa.int64()))], ["doc_id", "ids", "counts"]
        )

    named = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
    encoded = named.mapInArrow(run, "doc_id bigint, ids binary, counts array<bigint>")
    saved = saved_table(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")
    counted = saved.where("counts IS NOT NULL").select(F.posexplode("counts").alias("id", "n")).where("n > 0")
    return saved.where("ids IS NOT NULL").select("doc_id", "row", "ids"), counted


def ids_by_frequency(counted: DataFrame, content: str, end_id: int = 2) -> np.ndarray:
    """All ids of the vocabulary, the most frequent first, ties by id.

    What reaches the driver is no longer than the vocabulary.
    """
    totals = np.zeros(max(Tokenizer.from_str(content).get_vocab_size(), end_id + 1), np.int64)
    for row in counted.groupBy("id").agg(F.sum("n")).collect():
        totals[row[0]] = row[1]
    return np.argsort(-totals, kind="stable")


def write_token_files(encoded: DataFrame, folder: str, by_frequency: np.ndarray) -> DataFrame:
    """Writes the ids of all documents in ascending order of ``doc_id`` and returns the table of files.

    That table has ``part`` (the files' order), ``path`` and ``n_ids``.
    Documents are dealt out by ranges of ``doc_id``, so every task writes one
    file.  Documents with equal ids stand in any order and may be in several
    files; those without an id come first.
    """
    tasks = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = encoded.repartitionByRange(tasks, "doc_id", "row").sortWithinPartitions("doc_id", "row").drop("row")
    ranks = np.empty(len(by_frequency), np.uint32)
    ranks[by_frequency] = np.arange(len(by_frequency))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        with new_part(folder, ".ids") as (path, stream):
            for part in (p for batch in batches for p in slices_by_ids(batch)):
                ids, sizes = unpacked_ids(part["ids"], narrowest(len(by_frequency)))
                write_block(stream, part["doc_id"].to_numpy(), sizes, ranks[ids])
                total += len(ids)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path], "n_ids": [total]})

    return checkpoint_table(ordered.mapInArrow(write, "part bigint, path string, n_ids bigint"))


def read_token_files(files: DataFrame, by_frequency: np.ndarray) -> DataFrame:
    """(``path``, ``doc_id``, ``at``, ``ids``) of every document; ``at`` counts the file's ids before it.

    ``ids`` holds little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            before = 0
            with opened(path) as stream:
                for names, sizes, ranks in read_blocks(stream):
                    offsets = np.concatenate([[0], np.cumsum(sizes)])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([path] * len(names), pa.string()),
                            pa.array(names, mask=names == NO_ID),
                            pa.array(offsets[:-1] + before),
                            packed_ids(by_frequency[ranks], sizes),
                        ],
                        ["path", "doc_id", "at", "ids"],
                    )
                    before += int(offsets[-1])

    tasks = max(1, files.count())
    return (
        files.select("path").repartition(tasks, "path").mapInArrow(read, "path string, doc_id bigint, at bigint, ids binary")
    )


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files, reads them back, and gives each document's place and checksum."""
    content = read_tokenizer()
    encoded, counted = encode_documents(read_table(spark, root, "documents"), content)
    by_frequency = ids_by_frequency(counted, content)
    files = write_token_files(encoded, new_work_dir(spark, "token-ids"), by_frequency)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_before"))
    return attach_by_key(read_token_files(files, by_frequency), offsets, ["path"]).select(
        "doc_id",
        (F.col("_before") + F.col("at")).alias("start"),
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
