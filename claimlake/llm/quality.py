"""Quality rules: fixed counts, and a calibrated classifier over hashed n-grams.

A logistic regression over hashed words, word pairs and character trigrams is
trained on labelled rows, its scores are turned into probabilities on rows
that the training did not see, and every document is scored in Arrow batches.
Documents that break a fixed rule, or whose probability of being good lies
under a fixed threshold, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.words import hash_words, mix, slices_by_bytes, split_words, window_hashes
from claimlake.operators.joins import attach_by_key
from claimlake.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Hashed features: one table for words and word pairs, one for character trigrams.
BITS = 16


@dataclass(frozen=True)
class Rules:
    """Thresholds, and the largest number of labelled rows that the classifier is trained on."""

    least_words: int = 10
    most_repeated_percent: int = 20
    least_probability: float = 0.5
    training_rows: int = 4000


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``starts``; 0 where nothing lies between."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def _owners(starts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def repeated_words(hashes: np.ndarray, starts: np.ndarray, size: int = 5) -> np.ndarray:
    """Per text, the words that lie in a window of ``size`` words found twice or more in it."""
    windows = window_hashes(hashes, size)
    if not len(windows):
        return np.zeros(len(starts) - 1, np.int64)
    owner = _owners(starts)
    inside = np.flatnonzero(owner[: len(windows)] == owner[size - 1 :])
    keys = mix(windows[inside] + owner[inside].astype(np.uint64))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = inside[counts[which] > 1]
    edges = np.bincount(again, minlength=len(hashes) + 1) - np.bincount(again + size, minlength=len(hashes) + 1)
    return _sums(np.cumsum(edges[:-1]) > 0, starts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    full = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    owner = _owners(starts)[full]
    codes = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False)[full]
    pairs = np.unique(owner * (len(lines) + 1) + codes) // (len(lines) + 1)
    n = len(texts)
    return np.bincount(owner, minlength=n) - np.bincount(pairs, minlength=n)


def text_counts(texts: pa.Array, words: pa.Array, starts: np.ndarray, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text."""
    return {
        "n_words": np.diff(starts),
        "word_chars": _sums(pc.utf8_length(words).to_numpy(zero_copy_only=False), starts),
        "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy(zero_copy_only=False),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(hashes, starts),
    }


def ngrams(texts: pa.Array, starts: np.ndarray, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and where each text's begin: words, word pairs, character trigrams.

    Trigrams are taken over the UTF-8 bytes.  The last feature or two of a text
    reach into the next one and are left out by the caller's starts and ends.
    """
    shift = np.uint64(64 - BITS)
    pairs = np.append(window_hashes(hashes, 2), np.uint64(0))[: len(hashes)]
    encoded = texts.cast(pa.binary())
    ends = np.frombuffer(encoded.buffers()[1], np.int32, len(encoded) + 1, encoded.offset * 4).astype(np.int64)
    data = np.frombuffer(encoded.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].astype(np.uint32)
    padded = np.append(data, np.zeros(2, np.uint32))
    grams = padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16)
    grams = grams * np.uint32(2654435761) >> np.uint32(32 - BITS)
    return [
        ((hashes >> shift).astype(np.int64), starts),
        ((pairs >> shift).astype(np.int64), starts),
        (grams.astype(np.int64) + (1 << BITS), ends - ends[0]),
    ]


def raw_scores(features: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> np.ndarray:
    """Per text, the sum over feature kinds of the mean weight of its features."""
    total = np.zeros(len(features[0][1]) - 1)
    for numbers, starts in features:
        total += _sums(weights[numbers].astype(np.float64), starts) / np.maximum(1, np.diff(starts))
    return total


def _hashed(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words, starts = split_words(texts)
    return words, starts, hash_words(words)


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_weights(docs: list[list[tuple[np.ndarray, np.ndarray]]], good: np.ndarray, steps: int = 60) -> np.ndarray:
    """Logistic regression by full-batch gradient steps of adaptive size."""
    rows, columns, shares = [], [], []
    for row, features in enumerate(docs):
        for numbers, _ in features:
            which, counts = np.unique(numbers, return_counts=True)
            rows.append(np.full(len(which), row)), columns.append(which)
            shares.append(counts / max(1, len(numbers)))
    row, column, share = np.concatenate(rows), np.concatenate(columns), np.concatenate(shares)
    weights, bias = np.zeros(2 << BITS), 0.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    balance = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    for step in range(1, steps + 1):
        error = balance * (_probability(np.bincount(row, share * weights[column], len(docs)) + bias) - good) / len(docs)
        slope = np.append(np.bincount(column, share * error[row], len(weights)) + 1e-8 * weights, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights.astype(np.float32)


def calibrate(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities (Platt's method, damped Newton steps)."""
    hits, misses = good.sum(), len(good) - good.sum()
    wanted = np.where(good, (hits + 1) / (hits + 2), 1 / (misses + 2))
    centre, spread = scores.mean(), scores.std() or 1.0
    design = np.stack([(scores - centre) / spread, np.ones(len(scores))], axis=1)
    line = np.zeros(2)
    for _ in range(50):
        p = _probability(design @ line)
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        line -= np.clip(np.linalg.solve(curve, design.T @ (p - wanted) + 1e-3 * line), -1, 1)
    return float(line[0] / spread), float(line[1] - line[0] * centre / spread)


@dataclass(frozen=True)
class Model:
    """Weights of the hashed features, and the calibration of their score."""

    weights: np.ndarray
    slope: float
    offset: float

    def probabilities(self, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return _probability(self.slope * raw_scores(features, self.weights) + self.offset)


def train(docs: DataFrame, labels: DataFrame, rows: int = Rules.training_rows) -> Model | None:
    """Trains on the ``rows`` labelled documents with the smallest hashed ids, four of five for the weights.

    The sample is of bounded size and is fitted in one task, which returns the
    weights alone.  ``labels`` has (``doc_id``, ``quality``), 1 for good.  None
    if either part lacks one of the two labels.
    """
    sample = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = attach_by_key(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), sample, ["doc_id"], "inner")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for part in range(batch.num_rows):
                row = batch.slice(part, 1)
                _, starts, hashes = _hashed(row["text"])
                found.append((row["doc_id"][0].as_py(), row["quality"][0].as_py() > 0, ngrams(row["text"], starts, hashes)))
        found.sort(key=lambda x: x[0])
        good = np.array([x[1] for x in found], bool)
        held = np.arange(len(found)) % 5 == 4
        if any(len(set(part)) < 2 for part in (good[held], good[~held])):
            return
        weights = fit_weights([x[2] for x, h in zip(found, held, strict=True) if not h], good[~held])
        scores = np.concatenate([raw_scores(x[2], weights) for x, h in zip(found, held, strict=True) if h])
        slope, offset = calibrate(scores, good[held])
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "slope": [slope], "offset": [offset]})

    fitted = texts.repartition(1).mapInArrow(fit, "weights binary, slope double, offset double").first()
    return fitted and Model(np.frombuffer(fitted["weights"], np.float32), fitted["slope"], fitted["offset"])


def with_quality(docs: DataFrame, model: Model | None, rules: Rules | None = None) -> DataFrame:
    """Adds the counts, ``probability``, ``base_failed`` and ``kept`` to every row of ``docs``.

    A NULL text counts as empty, which is too short to be kept.  Without a
    model ``probability`` is NULL and the fixed rules alone decide.  Columns
    of ``docs`` with the names of the added ones are replaced.
    """
    rules = rules or Rules()
    added = [*COUNTS, "probability"]
    docs = docs.drop(*added, "base_failed", "kept")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text"):
                texts = pc.fill_null(part["text"], "")
                words, starts, hashes = _hashed(texts)
                counts = text_counts(texts, words, starts, hashes)
                columns = [pa.array(counts[c], pa.int64()) for c in COUNTS]
                if model is None:
                    columns.append(pa.nulls(len(texts), pa.float64()))
                else:
                    columns.append(pa.array(model.probabilities(ngrams(texts, starts, hashes))))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    counted = docs.mapInArrow(run, schema + "".join(f", {c} bigint" for c in COUNTS) + ", probability double")
    repeated = 100 * F.col("n_repeat_words") > rules.most_repeated_percent * F.col("n_words")
    good = F.coalesce(F.col("probability") >= rules.least_probability, F.lit(True))
    return counted.withColumn("base_failed", (F.col("n_words") < rules.least_words) | repeated).withColumn(
        "kept", ~F.col("base_failed") & good
    )


def keep_good(docs: DataFrame, labels: DataFrame, rules: Rules | None = None) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns."""
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("_doc")
    rated = with_quality(docs.select("text", rest), train(docs, labels, (rules or Rules()).training_rows), rules)
    return rated.where("kept").select("text", "_doc.*").select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, calibrated probability and verdict for every document."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return with_quality(docs.select("doc_id", "text"), train(docs, labels)).drop("text")
