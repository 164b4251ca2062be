"""Find stretches of words that repeat periodically, and keep only their first repetition.

Periods are searched octave by octave: from 2**k up to 2**(k+1) words. Every repetition that is long
enough holds a multiple of 2**k from which the text equals itself one period later, so comparing
those few places finds all of them; the two ends are then extended word by word. A text of up to
``TILE_WORDS`` words is one tile. Longer texts are cut into overlapping tiles for each octave, the
longer the longer its periods, which are searched all over the cluster; what they find is shuffled
by text and period and stitched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fleetlens.llm.shingles import mix
from fleetlens.llm.units import offsets_of, slices

# A run has at least so many words, and so many repetitions.
LEAST_WORDS, LEAST_TIMES = 6, 4
TILE_WORDS = 1 << 14
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _extended(codes: np.ndarray, first: np.ndarray, period: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``first`` on, in one direction and up to ``most``, equal those a period later."""
    at = first[:, None] + step * np.arange(most)
    inside = (at >= 0) & (at + period[:, None] < len(codes))
    at = np.where(inside, at, 0)
    same = inside & (codes[at] == codes[np.minimum(at + period[:, None], len(codes) - 1)])
    return np.where(same.all(axis=1), most, same.argmin(axis=1))


def find_runs(codes: np.ndarray, sizes: np.ndarray, octaves: int = 62) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and smallest periods of all runs in texts that stand in a row, the longest first.

    ``codes`` are the words as numbers, ``sizes`` their number per text. Each text must end with a code
    that occurs nowhere else, so that nothing repeats across texts. Windows are compared by 64-bit hashes.
    """
    found = [np.zeros(0, np.int64)] * 3
    window = mix(codes.astype(np.uint64) * _ODD + np.uint64(1))
    ends = np.cumsum(sizes)
    for octave in range(octaves):
        base = 1 << octave
        enough = np.searchsorted(-sizes, -max(LEAST_WORDS, LEAST_TIMES * base), side="right")
        if not enough:
            break
        n = int(ends[enough - 1])
        # Now windows of twice the length: two octave bases.
        window = window[:n - base + 1]
        window = mix(window[:-base] * _ODD + window[base:])
        rows = np.concatenate([window, mix(np.arange(-len(window) % base, dtype=np.uint64))]).reshape(-1, base)
        row, column = np.nonzero(rows[1:] == rows[:-1, :1])
        anchor, period = row * base, column + base
        if len(found[0]) and len(anchor):
            # Inside a run of a smaller period, longer periods are only its multiples.
            reach = np.zeros(n, np.int64)
            known = found[0] < n
            np.maximum.at(reach, found[0][known], (found[1] - found[2])[known])
            new = anchor + period > np.maximum.accumulate(reach)[anchor]
            anchor, period = anchor[new], period[new]
        if not len(anchor):
            continue
        order = np.lexsort((anchor, period))
        anchor, period = anchor[order], period[order]
        breaks = np.flatnonzero((np.diff(anchor) != base) | (np.diff(period) != 0))
        first, last, period = anchor[np.r_[0, breaks + 1]], anchor[np.r_[breaks, len(anchor) - 1]], period[np.r_[0, breaks + 1]]
        start = first - _extended(codes[:n], first - 1, period, -1, base)
        end = last + 2 * base + period + _extended(codes[:n], last + 2 * base, period, 1, base)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        found = [np.concatenate([a, b[long]]) for a, b in zip(found, (start, end, period))]
    return found[0], found[1], found[2]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in a row, and the number of words of each text; null has none."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.string()), "")))
    flat = split.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    at = offsets_of(real)[split.offsets.to_numpy() - split.offsets[0].as_py()]
    return flat.filter(pa.array(real)), np.diff(at)


def _codes(words: pa.Array) -> np.ndarray:
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _runs_of_texts(words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of every run, by text, start and period."""
    order = np.argsort(-counts, kind="stable")
    sizes, first = counts[order] + 1, offsets_of(counts)[:-1][order]
    begins = offsets_of(sizes)
    place = np.arange(begins[-1]) - np.repeat(begins[:-1], sizes)
    last = place == np.repeat(sizes, sizes) - 1
    codes = np.empty(len(place), np.int64)
    codes[~last] = _codes(words)[(np.repeat(first, sizes) + place)[~last]]
    codes[last] = len(words) + np.arange(len(sizes))
    start, end, period = find_runs(codes, sizes)
    text = np.searchsorted(begins, start, side="right") - 1
    rows = np.stack([order[text], start - begins[text], end - start, period]) if len(start) else np.zeros((4, 0), np.int64)
    return tuple(rows[:, np.lexsort((rows[3], rows[1], rows[0]))])


def _collapsed(words: pa.Array, counts: np.ndarray, text: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    """Texts without the words that repeat those of one period before, joined by single spaces."""
    at = offsets_of(counts)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, at[text] + start + period, 1)
    np.add.at(change, at[text] + start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    lists = pa.ListArray.from_arrays(pa.array(offsets_of(kept)[at], pa.int32()), words.filter(pa.array(kept)))
    return pc.binary_join(lists, " ")


def _run_lists(n: int, text: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], names=["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), runs)


@F.arrow_udf(T.StructType([T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]))
def _solved(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for part in slices(texts):
            words, counts = _words(part)
            runs = _runs_of_texts(words, counts)
            yield pa.StructArray.from_arrays([_run_lists(len(part), *runs), _collapsed(words, counts, *runs)], names=["runs", "collapsed"])


@F.arrow_udf(T.StringType())
def _without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Texts without the repetitions of runs that are known."""
    for texts, runs in batches:
        for i in range(len(texts)):
            words, counts = _words(texts.slice(i, 1))
            own = runs.slice(i, 1).flatten()
            start, length, period = (own.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            yield _collapsed(words, counts, np.zeros(len(start), np.int64), start, length, period)


def tiles_of(n: int, tile: int) -> Iterator[tuple[int, int, int, int]]:
    """Tiles of ``n`` words: the lowest and the highest octave searched in them, start and end.

    Neighbouring tiles share a quarter of their words: four of the longest periods searched in them.
    """
    low, high, size = 0, (tile // 16).bit_length() - 2, tile
    while LEAST_TIMES << low <= n:
        if size >= n:
            yield low, 62, 0, n
            return
        start = 0
        while True:
            yield low, high, start, min(n, start + size)
            if start + size >= n:
                break
            start += size - size // 4
        low, high, size = high + 1, high + 1, 2 * size


def _stitched_runs(texts: DataFrame, tile: int) -> DataFrame:
    """``key`` and ``runs`` of long texts (``key``, ``text``) in which there are any."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes = _codes(_words(batch.column(1).slice(i, 1))[0])
                for low, high, start, end in tiles_of(len(codes), tile):
                    yield pa.RecordBatch.from_pydict(
                        {"key": batch.column(0).slice(i, 1), "low": pa.array([low], pa.int32()), "high": pa.array([high], pa.int32()),
                         "first": pa.array([start], pa.int64()),
                         "task": pa.array([TaskContext.get().partitionId()], pa.int32()), "codes": pa.array([codes[start:end].astype("<i4").tobytes()], pa.binary())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, low, high, first, data in zip(*(batch.column(i) for i in range(5))):
                codes = np.append(np.frombuffer(data.as_buffer(), "<i4").astype(np.int64), -1)
                start, end, period = find_runs(codes, np.array([len(codes)]), high.as_py() + 1)
                mine = period >= 1 << low.as_py()
                yield pa.RecordBatch.from_pydict({"key": pa.array([key.as_py()] * int(mine.sum()), pa.string()), "period": period[mine],
                                                  "start": first.as_py() + start[mine], "end": first.as_py() + end[mine]})

    # With the task that cut them, so that tiles of copies do not all come together.
    parts = (texts.mapInArrow(cut, "key string, low int, high int, first long, task int, codes binary")
             .repartition("key", "low", "first", "task").drop("task"))
    found = parts.mapInArrow(search, "key string, period long, start long, end long").distinct()
    # Parts of one run share at least a period; two runs of the same period share less.
    by_start = Window.partitionBy("key", "period").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    islands = (found.withColumn("new", F.coalesce((F.col("start") > before - F.col("period")).cast("int"), F.lit(1)))
               .withColumn("run", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return islands.groupBy("key").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def collapse_runs(docs: DataFrame, text: str = "text", tile: int = TILE_WORDS) -> DataFrame:
    """Documents with their periodic ``runs`` of words and the text ``collapsed`` to one repetition each.

    Words are the stretches between ASCII white space. A run is a stretch with a smallest period, four
    times as long at least and no less than six words, that no neighbouring word extends. ``runs`` lists
    ``start`` (from 0), ``length`` and ``period`` in words, by start and then period. ``collapsed`` lacks
    every word that lies in a run behind its first period, and has single spaces between words. Null and
    empty texts have no runs and an empty ``collapsed``; columns so named are replaced.
    """
    rest = [F.col(c) for c in docs.columns if c not in ("runs", "collapsed")]
    # More words than a tile holds need at least two bytes each.
    long = F.coalesce(F.octet_length(text) > 2 * tile, F.lit(False))
    short = docs.where(~long).select(*rest, _solved(F.col(text)).alias("_found")).select(*rest, "_found.runs", "_found.collapsed")
    keyed = docs.where(long).select(*rest, F.sha2(text, 256).alias("_key"))
    runs = _stitched_runs(keyed.select("_key", F.col(text).cast("string")), tile).withColumnsRenamed({"key": "_key", "runs": "_runs"})
    known = F.coalesce("_runs", F.array().cast(RUNS))
    return short.unionByName(keyed.join(runs, "_key", "left").select(*rest, known.alias("runs"), _without(F.col(text), known).alias("collapsed")))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and SHA-256 digests of all runs and of the text left.

    Of runs of equal length the one that starts first counts, then the one with the smaller period;
    ``exponent_milli`` is how often it repeats, in thousandths. Without runs these four are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    longest = found.withColumn("_best", best)
    start, length, period = -F.col("_best.col2"), F.col("_best.length"), -F.col("_best.col3")
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
