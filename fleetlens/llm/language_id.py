"""Language identification by a convolutional network over bytes.

Filters of several widths slide over the bytes of fixed-length windows; each keeps its strongest
response in a window, and a softmax layer turns these into language probabilities. The network is
trained in numpy on a bounded sample of labelled texts and then reads every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_table
from fleetlens.llm.units import slices

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
UNKNOWN = "und"


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``WINDOW`` bytes over all of each text, zero-padded, and the number of rows of each text."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = -(-sizes // WINDOW)
    out = np.zeros(int(rows.sum()) * WINDOW, np.uint8)
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    shift = (np.cumsum(rows) - rows) * WINDOW - (np.cumsum(sizes) - sizes)
    out[np.arange(len(data)) + np.repeat(shift, sizes)] = data
    return out.reshape(-1, WINDOW), rows


@dataclass
class ByteConvNet:
    """``taps[w][j]`` holds the weight of each byte value at place j of the filters of one width."""

    languages: list[str]
    taps: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> ByteConvNet:
        taps = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        n = FILTERS * len(WIDTHS)
        return cls(languages, taps, np.zeros(n, np.float32), rng.normal(0, n ** -0.5, (n, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of every filter in every row, and where it was."""
        top, where = [], []
        for taps in self.taps:
            n = rows.shape[1] - len(taps) + 1
            total = taps[0].take(rows[:, :n], axis=0)
            for j in range(1, len(taps)):
                total += taps[j].take(rows[:, j:j + n], axis=0)
            top.append(total.max(axis=1))
            where.append(total)
        return np.concatenate(top, axis=1), where

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        out = []
        for i in range(0, len(rows), 128):
            hidden = np.maximum(self.responses(rows[i:i + 128])[0] + self.bias, 0)
            out.append(_softmax(hidden @ self.dense + self.offset))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)), np.float32)

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int, rng: np.random.Generator, rate: float = 0.01) -> None:
        """Adam on the cross entropy, in batches of 64 rows."""
        params = [*self.taps, self.bias, self.dense, self.offset]
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
                x, step = rows[batch], step + 1
                top, totals = self.responses(x)
                hidden = np.maximum(top + self.bias, 0)
                error = _softmax(hidden @ self.dense + self.offset)
                error[np.arange(len(batch)), labels[batch]] -= 1
                error /= len(batch)
                back = (error @ self.dense.T) * (hidden > 0)
                grads = []
                for k, total in enumerate(totals):
                    at, own = total.argmax(axis=1), back[:, k * FILTERS:(k + 1) * FILTERS]
                    grad = np.zeros_like(self.taps[k])
                    for j in range(len(grad)):
                        np.add.at(grad[j], (x[np.arange(len(x))[:, None], at + j], np.arange(FILTERS)), own)
                    grads.append(grad)
                grads += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
                for p, g, m, v in zip(params, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = 4_000, sample_chars: int = 1_024,
        epochs: int = 6, seed: int = 0) -> ByteConvNet | None:
    """Train on at most ``sample_rows`` labelled texts, a stretch of ``sample_chars`` from anywhere in each.

    Copies of a text with the same label count as one. Rows without text or label are passed over;
    without any usable row there is no model (None).
    """
    text, order = F.lower(F.col(text)), F.xxhash64(F.lit(seed), F.col(text))
    start = F.pmod(order, F.greatest(F.length(text) - sample_chars, F.lit(0)) + 1) + 1
    usable = (labelled.where(F.col(lang).isNotNull() & text.rlike(r"\p{L}"))
              .select(F.substring(text, start.cast("int"), F.lit(sample_chars)).alias("text"), F.col(lang).alias("lang"), order.alias("order")))
    # Only hashes are compared to find the sample, so that the texts themselves stay where they are.
    chosen = usable.select("order", "lang").distinct().orderBy("order", "lang").limit(sample_rows)
    sample = usable.join(F.broadcast(chosen), ["order", "lang"]).groupBy("order", "lang").agg(F.min("text").alias("text")).orderBy("order", "lang").toArrow()
    languages = sorted(set(sample.column("lang").to_pylist()))
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    rows, counts = windows(sample.column("text").combine_chunks())
    labels = np.repeat([languages.index(x) for x in sample.column("lang").to_pylist()], counts)
    used = (rows > 0).sum(axis=1) >= 16
    used = used if used.any() else ~used
    model = ByteConvNet.fresh(languages, rng)
    model.train(rows[used], labels[used], epochs, rng)
    return model


def identify(text: Column, model: ByteConvNet | None) -> Column:
    """A struct of ``lang_pred`` and ``score``, the mean probability over all windows of the whole text.

    Texts that are null or have no letter, and all texts without a model, are ``und`` with score 0.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        for texts in batches:
            for part in slices(texts, 1 << 20):
                rows, counts = windows(part)
                weight = (rows > 0).sum(axis=1)[:, None]
                sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(model.probabilities(rows) * weight, axis=0)])
                ends = np.cumsum(counts)
                mean = sums[ends] - sums[ends - counts]
                mean /= np.maximum(mean.sum(axis=1, keepdims=True), 1e-9)
                best = mean.argmax(axis=1)
                yield pa.StructArray.from_arrays(
                    [pa.array([model.languages[i] for i in best], pa.string()), pa.array(mean[np.arange(len(best)), best].clip(0, 1))],
                    fields=list(kind))

    # A filter on the result would otherwise run the model once more.
    once = predict.asNondeterministic()
    return F.when(text.rlike(r"\p{L}"), once(F.lower(text))).otherwise(nothing)


def held_out(folds: int = 5) -> Column:
    """Documents that are kept from training, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", held_out().alias("held_out"), identify(F.col("text"), fit(docs.where(~held_out()))).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
