"""Near-duplicate documents by b-bit MinHash.

Every text becomes a set of hashed word shingles.  The minima of many hash
functions over the set are banded into bucket keys, and only the low bits of
each minimum are retained, packed into a few 64-bit words.  Documents that
share a bucket are candidates; the share of equal low bits, corrected for the
collisions that so few bits have by chance, estimates their similarity, and
the pairs near or above the threshold are confirmed on the full sets.

Pairs stay few in large buckets.  Texts with equal sets are one class from the
start.  Then each member of a bucket is compared with a handful of pivots,
which joins large groups of near copies at the cost of a few pairs per member.
Afterwards only members that are still in different components, and whose set
sizes and estimates allow the wanted similarity, are compared with each other,
so no link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.words import hash_words, mix, slices_by_bytes, split_words, window_hashes
from claimlake.operators.graph import connected_components
from claimlake.operators.joins import attach_by_key
from claimlake.sources.files import checkpoint_table
from claimlake.sources.tables import read_table


@dataclass(frozen=True)
class MinHash:
    """Parameters of the near-duplicate search.

    Two sets of similarity s share a bucket with probability
    1 - (1 - s ** rows) ** bands: for 0.85 all but about 3 in ten million.
    """

    shingle: int = 5
    percent: int = 85
    bands: int = 32
    rows: int = 6
    bits: int = 4
    pivots: int = 2
    #: Standard errors by which an estimate may fall short before a pair is dropped.
    slack: float = 5.0

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def least_equal(self) -> int:
        """The number of equal low-bit values from which a pair is confirmed."""
        chance = 0.5**self.bits
        expected = chance + (1 - chance) * self.percent / 100
        error = math.sqrt(expected * (1 - expected) / self.hashes)
        return math.floor(self.hashes * (expected - self.slack * error))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, words lower-cased (A-Z).

    A text with fewer words than ``size`` has one shingle, its whole sequence;
    one without words has none.
    """
    words, starts = split_words(texts, lower=True)
    hashes = hash_words(words)
    windows = window_hashes(hashes, size)
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a >= size:
            yield np.unique(windows[a : b - size + 1])
        else:
            yield window_hashes(hashes[a:b], b - a)[:1] if b > a else np.empty(0, np.uint64)


def _signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over the set, in blocks of bounded size."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        block = shingles[k : k + 4096]
        np.minimum(least, (factors[:, None] * block + shifts[:, None]).min(axis=1), out=least)
    return mix(least)


def signatures(docs: DataFrame, setting: MinHash) -> DataFrame:
    """(``_id``, ``_text``) rows to (``_id``, ``n_shingles``, ``set_key``, ``packed``, ``buckets``).

    ``set_key`` holds 128 bits of the whole shingle set.  It, ``packed`` and
    ``buckets`` are NULL for a text without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.Generator(np.random.PCG64(20240501))
        factors, shifts = (draw.integers(0, 2**63, setting.hashes, dtype=np.uint64) * 2 + 1 for _ in range(2))
        weights = draw.integers(0, 2**63, setting.rows, dtype=np.uint64) * 2 + 1
        per_word = 64 // setting.bits
        places = (np.arange(setting.hashes) % per_word * setting.bits).astype(np.uint64)
        low = np.uint64(2**setting.bits - 1)
        band = np.arange(setting.bands, dtype=np.uint64)
        for batch in batches:
            for part in slices_by_bytes(batch, "_text"):
                sizes, keys, packed, buckets = [], [], [], []
                for found in shingle_sets(part.column("_text"), setting.shingle):
                    sizes.append(len(found))
                    if not len(found):
                        keys.append(None), packed.append(None), buckets.append(None)
                        continue
                    least = _signature(found, factors, shifts)
                    keys.append(np.array([found.sum(), mix(found).sum()], np.uint64).tobytes())
                    bits = np.add.reduceat((least & low) << places, np.arange(0, setting.hashes, per_word))
                    packed.append(bits.view(np.int64))
                    grouped = (least.reshape(setting.bands, setting.rows) * weights).sum(axis=1, dtype=np.uint64)
                    buckets.append(mix(grouped + band).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(packed, pa.list_(pa.int64())),
                        pa.array(buckets, pa.list_(pa.int64())),
                    ],
                    ["_id", "n_shingles", "set_key", "packed", "buckets"],
                )

    kind = docs.schema["_id"].dataType.simpleString()
    return docs.mapInArrow(
        run, f"_id {kind}, n_shingles bigint, set_key binary, packed array<bigint>, buckets array<bigint>"
    )


def full_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """(``_id``, ``_text``) rows to (``_id``, ``shingles``), the whole hashed set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "_text"):
                sets = [s.view(np.int64) for s in shingle_sets(part.column("_text"), shingle)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array(sets, pa.list_(pa.int64()))], ["_id", "shingles"]
                )

    return docs.mapInArrow(run, f"_id {docs.schema['_id'].dataType.simpleString()}, shingles array<bigint>")


def equal_values(a: Column, b: Column, setting: MinHash) -> Column:
    """How many of the packed low-bit values two signatures share.

    The differing bits of each value are folded onto its lowest bit, so one
    bit count per 64-bit word counts the values that differ.
    """
    lowest = sum(1 << k for k in range(0, 64, setting.bits))
    lowest -= (lowest >> 63) << 64

    def differing(k: int) -> Column:
        x = a[k].bitwiseXOR(b[k])
        folded = reduce(lambda p, q: p.bitwiseOR(q), [F.shiftrightunsigned(x, s) for s in range(1, setting.bits)], x)
        return F.bit_count(folded.bitwiseAND(F.lit(lowest)))

    words = -(-setting.hashes * setting.bits // 64)
    return F.lit(setting.hashes) - reduce(lambda p, q: p + q, [differing(k) for k in range(words)])


def could_link(a: str, b: str, setting: MinHash) -> Column:
    """Set sizes and estimated similarity of two aliased classes allow a link."""
    na, nb = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * F.least(na, nb) >= setting.percent * F.greatest(na, nb)) & (
        equal_values(F.col(f"{a}.packed"), F.col(f"{b}.packed"), setting) >= setting.least_equal()
    )


def linked(a: str, b: str, setting: MinHash) -> Column:
    """Two full shingle sets reach the wanted similarity."""
    # 100 * common >= percent * union, with the union written out.
    return (100 + setting.percent) * F.size(F.array_intersect(a, b)) >= setting.percent * (F.size(a) + F.size(b))


def confirmed(pairs: DataFrame, docs: DataFrame, setting: MinHash) -> DataFrame:
    """The (``a``, ``b``) pairs whose full shingle sets reach the wanted similarity."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct()
    texts = attach_by_key(docs, wanted, ["_id"], how="left_semi").dropDuplicates(["_id"])
    sets = checkpoint_table(full_sets(texts, setting.shingle))
    of_a, of_b = (sets.select(F.col("_id").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    return pairs.join(of_a, "a").join(of_b, "b").where(linked("set_a", "set_b", setting)).select("a", "b")


def _components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """(``_id``, ``component``) of the classes that have links."""
    ends = links.select(F.col("a").alias("_id"), F.col("b").alias("_key")).union(links.select("b", "b"))
    return connected_components(ends.select("_id"), ends, "_id", "_key")


def near_duplicate_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", setting: MinHash | None = None
) -> DataFrame:
    """(``id_column``, ``n_shingles``, ``component_id``) for every document.

    Documents are linked when 100 * intersection >= percent * union of their
    shingle sets; ``component_id`` is the smallest id reachable over links.  A
    NULL or blank text has no shingles and is linked with nothing.  A row with
    a NULL id is linked with nothing and has a NULL component.  Rows that
    repeat an id are taken as texts of one document.
    """
    setting = setting or MinHash()
    docs = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    signed = checkpoint_table(signatures(docs, setting))
    # Equal sets have equal signatures, so any row of a class serves for it.
    classes = checkpoint_table(
        signed.where("set_key IS NOT NULL AND _id IS NOT NULL")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("_id").alias("first_id"), F.any_value("packed").alias("packed"), F.any_value("buckets").alias("buckets"))
    )
    listed = classes.select("first_id", F.explode("buckets").alias("bucket"))
    orders = [F.min_by("first_id", F.xxhash64("first_id", F.lit(k))) for k in range(1, setting.pivots)]
    shared = (
        listed.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.array(F.min("first_id"), *orders).alias("pivots"))
        .where("n > 1")
        .select("bucket", "pivots")
    )
    members = checkpoint_table(attach_by_key(listed, shared, ["bucket"], how="inner"))
    thin = classes.select("first_id", "n_shingles", "packed")

    def with_signatures(pairs: DataFrame) -> DataFrame:
        a, b = thin.alias("x"), thin.alias("y")
        return (
            pairs.join(a, F.col("a") == F.col("x.first_id"))
            .join(b, F.col("b") == F.col("y.first_id"))
            .where(could_link("x", "y", setting))
            .select("a", "b")
        )

    to_pivots = (
        members.select(F.col("first_id").alias("a"), F.explode("pivots").alias("b")).where("a != b").distinct()
    )
    links = checkpoint_table(confirmed(checkpoint_table(with_signatures(to_pivots)), docs, setting))
    found = _components(classes, links)

    # What is still apart within a bucket is compared across components.
    labelled = attach_by_key(
        members.select(F.col("first_id").alias("_id"), "bucket"), found, ["_id"]
    ).select("_id", "bucket", F.coalesce("component", "_id").alias("component"))
    apart = (
        labelled.groupBy("bucket")
        .agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
        .where("_low != _high")
        .select("bucket")
    )
    left = checkpoint_table(
        attach_by_key(labelled, apart, ["bucket"], how="left_semi").join(
            classes.select(F.col("first_id").alias("_id"), "n_shingles", "packed", "buckets"), "_id"
        )
    )

    def rivals(rows: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
        a, b = rows.alias("x"), rows.alias("y")
        met = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component"))
        return a, b, met & could_link("x", "y", setting)

    a, b, met = rivals(left)
    with_rival = a.join(b, met, "left_semi").select("_id").distinct()
    sets = full_sets(attach_by_key(docs, with_rival, ["_id"], how="left_semi").dropDuplicates(["_id"]), setting.shingle)
    a, b, met = rivals(left.join(checkpoint_table(sets), "_id"))
    # A pair that shares several buckets is looked at in the first of them, and
    # confirmed inside the join, so that only links come out of it.
    once = F.get(F.array_intersect("x.buckets", "y.buckets"), F.lit(0)) == F.col("x.bucket")
    across = checkpoint_table(
        a.join(b, met & (F.col("x._id") < F.col("y._id")) & once & linked("x.shingles", "y.shingles", setting)).select(
            F.col("x._id").alias("a"), F.col("y._id").alias("b")
        )
    )
    if not across.isEmpty():
        links = checkpoint_table(links.union(across))
        found = _components(classes, links)
    whole = attach_by_key(
        classes.select("set_key", "n_shingles", F.col("first_id").alias("_id")), found, ["_id"]
    ).select("set_key", "n_shingles", F.coalesce("component", "_id").alias("component_id"))
    labelled_docs = attach_by_key(signed.select("_id", "n_shingles", "set_key"), whole, ["set_key", "n_shingles"])
    return labelled_docs.select(
        F.col("_id").alias(id_column),
        "n_shingles",
        F.when(F.col("_id").isNotNull(), F.coalesce("component_id", "_id")).alias("component_id"),
    )


def drop_near_copies(docs: DataFrame, setting: MinHash | None = None) -> DataFrame:
    """One document of each group of near copies, the one with the smallest ``doc_id``.

    Documents without words are alone in their group and stay.
    """
    found = near_duplicate_components(docs, setting=setting)
    gone = found.where("doc_id != component_id").select("doc_id")
    return attach_by_key(docs, gone, ["doc_id"], how="left_anti")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document its near-duplicate component and whether it stays."""
    docs = read_table(spark, root, "documents")
    return near_duplicate_components(docs).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
