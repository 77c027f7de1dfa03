"""Language identification by a small convolutional network over bytes.

Each byte has a learned vector; filters of several widths slide over a window
of fixed length, the strongest response of each filter is kept, and a softmax
layer turns these into language probabilities. The network is trained in numpy
on the Spark driver, on a bounded number of different texts of each language. Whole texts are
classified: every window of a text counts, and their mean probability decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import LOWER, text_blocks

WINDOW = 256
#: Different labelled texts of each language that the network is fitted on at most, and the characters in a row of each.
TRAINING_TEXTS, TRAINING_BYTES = 1000, 2 * WINDOW
#: How often the texts of a rare language are shown at most while those of the most frequent one are shown once.
REPEATS = 20
UNDETERMINED = "und"


@dataclass
class ByteConvNet:
    """Weights of the network and its languages, in class order."""

    languages: list[str]
    embedding: np.ndarray  # 256 x dimension
    filters: list[np.ndarray]  # per width: (width * dimension) x filters
    biases: list[np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray

    def _pooled(self, windows: np.ndarray):
        """Strongest response of each filter in each window, with what training needs of the way there."""
        embedded = self.embedding[windows]
        n, length, dimension = embedded.shape
        values, places = [], []
        for weights, bias in zip(self.filters, self.biases, strict=True):
            width = len(weights) // dimension
            flat = np.lib.stride_tricks.sliding_window_view(embedded.reshape(n, -1), width * dimension, 1)[:, ::dimension]
            response = (flat.reshape(-1, width * dimension) @ weights).reshape(n, length - width + 1, -1)
            places.append(response.argmax(1))
            values.append(np.maximum(np.take_along_axis(response, places[-1][:, None], 1)[:, 0] + bias, 0))
        return np.concatenate(values, 1), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each row of ``windows``, bytes of fixed length."""
        scores = self._pooled(windows)[0] @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, *self.biases, self.out, self.out_bias]


def train(windows: np.ndarray, labels: list[str], epochs: int = 6, rate: float = 0.003, seed: int = 0) -> ByteConvNet:
    """Fit the network by Adam on labelled windows, in batches of 64."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    dimension, widths, count = 8, (2, 3, 4), 12
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    net = ByteConvNet(
        languages,
        rng.standard_normal((256, dimension)).astype(np.float32),
        [draw(w * dimension, count) for w in widths],
        [np.zeros(count, np.float32) for _ in widths],
        draw(count * len(widths), len(languages)),
        np.zeros(len(languages), np.float32),
    )
    first = [np.zeros_like(w) for w in net.weights()]
    second = [np.zeros_like(w) for w in net.weights()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            pooled, places = net._pooled(windows[rows])
            scores = pooled @ net.out + net.out_bias
            scores = np.exp(scores - scores.max(1, keepdims=True))
            error = scores / scores.sum(1, keepdims=True)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ net.out.T) * (pooled > 0)
            embedding = np.zeros_like(net.embedding)
            filters, biases = [], []
            for k, width in enumerate(widths):
                part = back[:, k * count : (k + 1) * count]
                taken = np.take_along_axis(
                    windows[rows][:, None, :], places[k][:, :, None] + np.arange(width), 2
                )  # the bytes under each filter's strongest response
                inputs = net.embedding[taken].reshape(len(rows), count, -1)
                filters.append(np.einsum("nf,nfi->if", part, inputs))
                biases.append(part.sum(0))
                spread = part[:, :, None] * net.filters[k].T[None]
                np.add.at(embedding, taken.reshape(-1), spread.reshape(-1, dimension))
            gradients = [embedding, *filters, *biases, pooled.T @ error, error.sum(0)]
            step += 1
            for w, g, m, v in zip(net.weights(), gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def _windows(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of ``length`` bytes, lower-cased, the last row of each padded with spaces; and each row's text."""
    counts = -(-np.diff(offsets) // length)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[text] + (np.arange(len(text)) - (np.cumsum(counts) - counts)[text]) * length
    places = starts[:, None] + np.arange(length)
    inside = places < offsets[text + 1][:, None]
    rows = LOWER[data[np.minimum(places, max(len(data) - 1, 0))]] if len(data) else np.zeros((0, length), np.uint8)
    return np.where(inside, rows, np.uint8(32)), text


def training_sample(docs: DataFrame, label: str = "lang", texts: int = TRAINING_TEXTS) -> DataFrame:
    """``text, label``: excerpts of up to ``texts`` different texts of each language, those first in an order by hash.

    An excerpt has `TRAINING_BYTES` characters from anywhere in its text.
    """
    places = F.greatest(F.char_length("text") - TRAINING_BYTES, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("text"), places) + 1).cast("int")
    labelled = docs.where(F.col(label).isNotNull() & (F.length(F.trim("text")) > 0)).select(
        F.substring(F.col("text"), start, F.lit(TRAINING_BYTES)).alias("text"), F.col(label).cast("string").alias("label")
    ).withColumn("key", F.xxhash64("text"))
    keys = labelled.select("label", "key").distinct().checkpoint()
    # Of a frequent language only about twice as many keys as needed are put in order.
    share = keys.groupBy("label").agg((F.lit(2.0 * texts + 100) / F.count(F.lit(1))).alias("share"))
    few = keys.join(F.broadcast(share), "label").where(F.pmod("key", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.pmod("key", F.lit(1 << 30)), "key"))
    chosen = few.withColumn("place", place).where(F.col("place") <= texts).select("label", "key")
    return labelled.join(F.broadcast(chosen), ["label", "key"], "left_semi").groupBy("label", "key").agg(F.min("text").alias("text")).orderBy("label", "key").select("text", "label")


def fit(docs: DataFrame, label: str = "lang", texts: int = TRAINING_TEXTS) -> ByteConvNet | None:
    """Train on up to ``texts`` different labelled texts of each language.

    The rows collected are bounded by ``texts`` for each language and
    `TRAINING_BYTES` for each text. Every language with a text is learned; the
    texts of rare ones are shown more often. None if no row has a text and a
    label.
    """
    sample = training_sample(docs, label, texts).toArrow()
    if not sample.num_rows:
        return None
    rows, labels = [], []
    for block in text_blocks(iter(sample.to_batches())):
        windows, text = _windows(block.data, block.offsets, WINDOW)
        rows.append(windows)
        labels += [block.rows["label"][i].as_py() for i in text.tolist()]
    windows = np.concatenate(rows)
    _, language, held = np.unique(labels, return_inverse=True, return_counts=True)
    shown = np.repeat(np.arange(len(labels)), np.minimum(held.max() // held, REPEATS)[language])
    return train(windows[shown], [labels[i] for i in shown.tolist()])


def identify(docs: DataFrame, net: ByteConvNet | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the text's windows.

    NULL texts and texts without a letter get ``und`` with score 0, and all
    texts do without a network. Columns of these names are replaced.
    """
    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    kept = docs.drop("lang_pred", "score", "_letter").withColumn("_letter", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    schema = kept.drop("_letter").select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    for name in ("lang_pred", "score"):
        schema[name].nullable = True

    def run(batches):
        names = np.array([*net.languages, UNDETERMINED], object)
        for block in text_blocks(batches, text, limit=500_000):
            total = np.zeros((block.rows.num_rows, len(net.languages)))
            windows, owner = _windows(block.data, block.offsets, WINDOW)
            for at in range(0, len(windows), 512):
                np.add.at(total, owner[at : at + 512], net.probabilities(windows[at : at + 512]))
            total /= np.maximum(np.bincount(owner, minlength=len(total)), 1)[:, None]
            letter = block.rows["_letter"].to_numpy(zero_copy_only=False)
            rows = block.rows.drop_columns(["_letter"])
            new = [
                pa.array(names[np.where(letter, total.argmax(1), len(names) - 1)], pa.string()),
                pa.array(np.where(letter, total.max(1), 0.0)),
            ]
            yield pa.RecordBatch.from_arrays([*rows.columns, *new], names=[*rows.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, schema)


def _held_out(doc_id: str = "doc_id"):
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by id, is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    net = fit(docs.where(~_held_out()))
    found = identify(docs.select(F.col("doc_id").cast("bigint"), "text"), net)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
