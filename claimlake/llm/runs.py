"""Stretches of a text that repeat with a fixed period, such as looping output or copied table rows.

Pairs of places with equal surroundings propose the periods.  Looking at every
place would give too many pairs, so places are chosen by their own words: at
each scale, a place is taken if the least hash of the windows next to it lies
at one of their ends.  Equal stretches get equal places, every stretch of three
windows has one, and few are taken.  Surroundings with a very small period
would give none or too many; those regions are left out, as a smaller scale has
found them already, and where two of them meet, their meeting proposes the
longer periods that begin there.  Every proposal is checked on the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.quality import repeated_words
from claimlake.llm.words import hash_words, mix, slices_by_bytes, split_words

#: A run has this many words at least, and twice its period.
LEAST_WORDS = 12
#: Periods below it are found by comparing all words; the others from pairs of places.
FIRST_PAIRED = LEAST_WORDS // 2
#: A window of a scale counts as highly periodic if it holds its period this many times.
HIGHLY = 3
NONE = np.iinfo(np.uint64).max


def _stretches(codes: np.ndarray, period: int, least: int) -> np.ndarray:
    """(start, end) of all longest stretches of ``least`` words or more with the period."""
    same = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    edges[:, 1] += period
    return edges[edges[:, 1] - edges[:, 0] >= least]


def _equal_ahead(codes: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and from ``b`` on are equal, forwards (1) or backwards (-1); ``a < b``."""
    total, size = 0, 64
    while True:
        room = min(size, len(codes) - b if step > 0 else a + 1)
        if room <= 0:
            return total
        x, y = (codes[k : k + room] if step > 0 else codes[k - room + 1 : k + 1][::-1] for k in (a, b))
        differ = np.flatnonzero(x != y)
        if len(differ):
            return total + int(differ[0])
        total, a, b, size = total + room, a + step * room, b + step * room, 2 * size


class _Found:
    """The runs found so far, by start and end; of several periods of a run the smallest counts."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.runs: dict[tuple[int, int], int] = {}

    def add(self, start: int, end: int, period: int) -> None:
        if end - start >= max(LEAST_WORDS, 2 * period):
            self.runs[start, end] = min(period, self.runs.get((start, end), period))

    def check(self, places: np.ndarray, period: int) -> None:
        """Adds the runs with ``period`` in which one of the sorted ``places`` and the place a period later lie."""
        next_place = 0
        while next_place < len(places):
            place = int(places[next_place])
            after = _equal_ahead(self.codes, place, place + period, 1)
            before = _equal_ahead(self.codes, place - 1, place + period - 1, -1)
            if after:
                self.add(place - before, place + after + period, period)
            next_place = max(next_place + 1, int(np.searchsorted(places, place + after)))


def synchronising_places(hashes: np.ndarray, size: int, periodic: list[tuple[int, int]]) -> np.ndarray:
    """Places chosen by the ``2 * size`` words from them on; ``hashes`` are those of all windows of ``size`` words.

    Windows that lie inside a ``periodic`` stretch are left out.
    """
    hashes = hashes.copy()
    for start, end in periodic:
        hashes[start : max(start, end - size + 1)] = NONE
    least, width = hashes, 1
    while width < size:  # the least hash of ``width`` windows
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    first, last = hashes[:-size], hashes[size:]
    least = np.minimum(least[: len(last)], last)
    return np.flatnonzero((least != NONE) & ((least == first) | (least == last)))


def _paired(places: np.ndarray, surroundings: np.ndarray, nearest: int, furthest: int) -> Iterator[tuple[np.ndarray, int]]:
    """The sorted places that have equal surroundings at each wanted distance after them, and that distance.

    Surroundings that are not highly periodic repeat at most a few times within it.
    """
    order = np.lexsort((places, surroundings))
    places, surroundings = places[order], surroundings[order]
    pairs, step = [np.empty((2, 0), np.int64)], 1
    while step < len(places):
        distance = places[step:] - places[:-step]
        near = (surroundings[step:] == surroundings[:-step]) & (distance < furthest)
        if not near.any():
            break
        far = near & (distance >= nearest)
        pairs.append(np.stack([distance[far], places[:-step][far]]))
        step += 1
    distances, firsts = np.concatenate(pairs, axis=1)
    order = np.lexsort((firsts, distances))
    distances, firsts = distances[order], firsts[order]
    for group in np.split(np.arange(len(order)), np.flatnonzero(np.diff(distances)) + 1):
        if len(group):
            yield firsts[group], int(distances[group[0]])


def periodic_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in the words, given as numbers, by start and period.

    A run is a stretch of at least 12 words and two periods that no word next
    to it extends; its period is the smallest one.
    """
    codes = np.asarray(codes, np.int64)
    found, small = _Found(codes), []
    for period in range(1, min(FIRST_PAIRED, len(codes))):
        for start, end in _stretches(codes, period, max(4, min(LEAST_WORDS, HIGHLY * period))).tolist():
            small.append((start, end, period))
            found.add(start, end, period)
    size, hashes = 1, mix(codes.astype(np.uint64) + np.uint64(1))
    while 12 * size <= len(codes):
        hashes = mix(mix(hashes[:-size]) + hashes[size:])
        size *= 2
        regions = [(a, b) for a, b, p in small if HIGHLY * p <= size <= b - a]
        regions += [(a, b) for (a, b), p in found.runs.items() if FIRST_PAIRED <= p <= size // HIGHLY and b - a >= size]
        places = synchronising_places(hashes, size, regions)
        both = mix(mix(hashes[:-size]) + hashes[size:])
        for firsts, distance in _paired(places, both[places], 3 * size, 6 * size):
            found.check(firsts, distance)
        # Later scales count on the runs of this one, those between two periodic regions included.
        _between_regions(found, 3 * size, 6 * size)
    return sorted(((a, b - a, p) for (a, b), p in found.runs.items()), key=lambda r: (r[0], r[2]))


def _between_regions(found: _Found, nearest: int, furthest: int) -> None:
    """Proposes the periods of runs that consist of two highly periodic regions with the same small period."""
    regions = sorted((p, a, b) for (a, b), p in found.runs.items() if b - a >= max(nearest, HIGHLY * HIGHLY * p))
    for (p, a, b), (q, c, d) in zip(regions[:-1], regions[1:], strict=True):
        if p != q or c > b:
            continue
        phase = next((k for k in range(p) if (found.codes[b - p - k : b - k] == found.codes[c : c + p]).all()), None)
        if phase is None:
            continue
        shift = c - (b - p - phase)
        for period in range(shift + -(-(nearest - shift) // p) * p, min(furthest, b - a + 1, d - c + 1), p):
            found.check(np.array([max(a, c - period)]), period)


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``id_column``, ``runs``, ``collapsed``) for every row of ``docs``.

    ``runs`` has (``start``, ``length``, ``period``) of every run, in words from
    0.  ``collapsed`` is the text with one period left of each run, its words
    joined by single spaces.  A NULL or blank text has no runs and collapses to
    an empty one.  Repeated ids give a row each; other columns are left out.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices_by_bytes(batch, "_text", 1 << 20)):
            words, starts = split_words(part["_text"])
            codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False) if len(words) else np.empty(0, np.int64)
            # Half of a run at least repeats at once, six words or more, which most texts never do.
            repeats = repeated_words(hash_words(words), starts, FIRST_PAIRED)
            kept, runs = np.ones(len(words), bool), [[] for _ in range(part.num_rows)]
            for row in np.flatnonzero(repeats):
                first = starts[row]
                for start, length, period in periodic_runs(codes[first : starts[row + 1]]):
                    runs[row].append({"start": start, "length": length, "period": period})
                    kept[first + start + period : first + start + length] = False
            offsets = np.concatenate([[0], np.cumsum(kept)])[starts].astype(np.int32)
            left = pa.ListArray.from_arrays(pa.array(offsets), words.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays(
                [part["_id"], pa.array(runs, spans), pc.binary_join(left, " ")], ["_id", "runs", "collapsed"]
            )

    spans = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    named = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    found = named.mapInArrow(
        run, f"_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )
    return found.select(F.col("_id").alias(id_column), "runs", "collapsed")


def run_report(found: DataFrame) -> DataFrame:
    """The number of runs of each document, its longest run, and digests of all runs and of the collapsed text."""
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    longest = F.array_max(order)
    length, period = longest["length"], -longest["col3"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-longest["col2"]).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
