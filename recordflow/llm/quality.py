"""Text quality from compression: a text is like the labelled texts whose dictionary packs it best.

Two zstandard dictionaries are built, one from good and one from bad labelled text. Each part
of a text is compressed with both. The difference of the two sizes, divided by their sum, and
how far the text can be compressed at all are mapped to a probability by logistic regression.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import documents, store, text_of

# Each part of this many bytes is compressed alone: within a long stream a text's own earlier
# words would replace the dictionary.
PART_BYTES = 1024


@dataclass
class QualityModel:
    """Dictionaries of good and bad text, and the weights that calibrate their difference."""

    good: bytes
    bad: bytes
    weights: np.ndarray | None = None


def measure(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """For each text: 1, the normalised size difference, and the mean compressed share, of its whole length."""
    packers = [
        zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            level=3, write_content_size=False, write_dict_id=False)
        for d in (good, bad)
    ]
    rows = np.zeros((len(texts), 3))
    for row, text in zip(rows, texts, strict=True):
        raw = text.encode("utf-8", "surrogatepass")
        parts = [raw[i : i + PART_BYTES] for i in range(0, len(raw), PART_BYTES)] or [b""]
        as_good, as_bad = (sum(len(p.compress(part)) for part in parts) for p in packers)
        row[:] = 1, (as_bad - as_good) / (as_bad + as_good), (as_good + as_bad) / (2 * len(raw) + 20)
    return rows


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(measured: np.ndarray) -> np.ndarray:
    """Inputs of the calibration: the difference counts by itself and by how compressible the text is."""
    one, difference, share = measured.T
    return np.stack([one, 10 * difference, share, 10 * difference * share, share**2], 1)


def train(texts: list[str], labels: list[int], dictionary_bytes: int = 64_000) -> QualityModel:
    """Build the dictionaries from one half of the texts and calibrate on the other half."""
    half = [i % 2 == 0 for i in range(len(texts))]

    def dictionary(label: int) -> bytes:
        """Passages of many texts one after the other, up to the dictionary's size."""
        own = [t.encode("utf-8", "surrogatepass") for t, k, h in zip(texts, labels, half, strict=True) if k == label and h]
        each = max(64, dictionary_bytes // max(1, len(own)))
        return b"\n".join(t[:each] for t in own)[:dictionary_bytes] or b"no text here"

    model = QualityModel(dictionary(1), dictionary(0))
    rest = [i for i, h in enumerate(half) if not h]
    truth = np.array([labels[i] for i in rest], float)
    model.weights = np.zeros(5)
    if len(set(truth)) < 2:
        model.weights[0] = 3.0 if labels and np.mean(labels) > 0.5 else -3.0
        return model
    x = features(measure([texts[i] for i in rest], model.good, model.bad))
    for _ in range(30):  # Newton's method
        p = logistic(x @ model.weights)
        slope = x.T @ (truth - p) - 0.01 * model.weights
        model.weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(5), slope)
    return model


def training_sample(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    texts: int = 3000, chars_per_text: int = 4000,
) -> tuple[list[str], list[int]]:
    """About `texts` labelled texts, chosen by a hash of the id.

    Of a longer text one passage of `chars_per_text` characters is taken, at a place that its
    hash decides. Labels other than 0 and 1 are left out.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    share = min(1.0, texts / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) < share * 1_000_003)
    chosen = store(chosen.groupBy(F.col(id_col).alias("label_id")).agg(F.max(label_col).alias("label")), "label-sample")
    text = text_of(docs[text_col])
    place = F.pmod(F.xxhash64(text), F.greatest(F.lit(1), F.length(text) - chars_per_text)) + 1
    passages = docs.join(chosen, docs[id_col] == chosen["label_id"]).select(
        F.substring(text, place.cast("int"), F.lit(chars_per_text)).alias("text"), "label").distinct()
    pairs = sorted(((zlib.crc32(r.text.encode("utf-8", "surrogatepass")), r.text, r.label) for r in passages.collect()))
    return [t for _, t, _ in pairs], [int(k) for _, _, k in pairs]


def quality_column(model: QualityModel, text: Column) -> Column:
    """The probability (0 to 1) that `text` is good."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(logistic(features(measure(batch.tolist(), model.good, model.bad)) @ model.weights))

    return score(text_of(text))


def score_quality(
    docs: DataFrame, labelled: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **sample
) -> DataFrame:
    """The quality of every text, learned from the `labelled` documents and their `labels`.

    Columns: the id, `score` (0 to 1, higher for texts like those labelled 1) and `predicted`
    (1 from a score of 0.5). A null text counts as empty; an empty text gets the score of a
    text that no dictionary helps to pack. If only one label occurs, every text is given it.
    Other columns are not read. Repeated rows each get a row.
    """
    model = train(*training_sample(labelled, labels, id_col, text_col, **sample))
    scored = docs.select(F.col(id_col), quality_column(model, F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones.

    `held_out` marks the third, chosen by a checksum of the id, from which nothing is learned.
    """
    docs = documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = documents(spark, data_dir, "labels").where(~held_out)
    found = score_quality(docs, docs, labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
