"""Text quality by nearest-neighbour voting over latent-semantic vectors.

A text becomes a vector of byte trigram weights and of how much it repeats itself; a singular
value decomposition of a labelled sample turns that into a short vector.  The sample's vectors
go to every worker.  Each document is compared with all of them, in blocks, and its nearest ones
vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.llm.tables import fold, read_table, sample_per_class
from cityframe.llm.text import ngram_cells, text_buffer, text_slices, window_hashes, word_hashes

CELLS = 1 << 12
#: Letters of either case, and digits, count as one character each: what matters is how a text is written.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[65:91], _SHAPES[97:123], _SHAPES[48:58], _SHAPES[128:] = 65, 97, 48, 97
#: Sizes of word windows whose repetition is measured, and the weight of that against the trigrams.
_REPEATS, _REPEAT_WEIGHT = (1, 3), 1.5


def _repetition(words: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Share of each row's word windows that occurred before in the row."""
    hashes, first = window_hashes(words, rows, size)
    owner = rows[first]
    both = np.sort(hashes >> np.uint64(12) | owner.astype(np.uint64) << np.uint64(52))
    total = np.bincount(owner, minlength=n_rows)
    if not len(both):
        return np.zeros(n_rows)
    new = both[np.concatenate(([True], both[1:] != both[:-1]))] >> np.uint64(52)
    return 1 - np.bincount(new.astype(np.int64), minlength=n_rows) / np.maximum(total, 1)


def term_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of weights per text: shares of its trigrams, dampened, then its repetition."""
    n_rows = len(offsets) - 1
    owner = np.repeat(np.arange(n_rows), np.diff(offsets))
    cells = ngram_cells(_SHAPES[data], 3, CELLS)
    inside = owner[:len(cells)] == owner[2:]
    counts = np.bincount(owner[:len(cells)][inside] * CELLS + cells[inside], minlength=n_rows * CELLS)
    terms = np.sqrt(counts.reshape(n_rows, CELLS).astype(np.float32))
    terms /= np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)
    words, rows = word_hashes(data, offsets)
    n_words = np.bincount(rows, minlength=n_rows)
    # Long texts repeat common words without being worse for it.
    usual = (1 / np.log2(n_words + 2), np.ones(n_rows))
    repeats = [_repetition(words, rows, n_rows, size) * u * 4 ** (size == 1) for size, u in zip(_REPEATS, usual)]
    return np.column_stack([terms, *[_REPEAT_WEIGHT * r for r in repeats], np.full(n_rows, 0.1)]).astype(np.float32)


@dataclass
class QualityModel:
    """The projection to latent vectors and the labelled vectors, each of length one."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, terms: np.ndarray) -> np.ndarray:
        vectors = terms @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, data: np.ndarray, offsets: np.ndarray, block: int = 256) -> np.ndarray:
        """Share of the similarity of each row's nearest labelled vectors that belongs to label 1."""
        found = []
        for start in range(0, len(offsets) - 1, block):
            mine = offsets[start:start + block + 1]
            cosines = self.latent(term_vectors(data[mine[0]:mine[-1]], mine - mine[0])) @ self.vectors.T
            nearest = np.argpartition(-cosines, self.neighbours - 1, axis=1)[:, :self.neighbours]
            # Cosines lie close together; their distance from 1 tells neighbours apart.
            weights = 1 / (1e-3 + 1 - np.minimum(np.take_along_axis(cosines, nearest, axis=1), 1).astype(np.float64))
            found.append((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1))
        return np.concatenate(found)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=1 << 20):
        terms = term_vectors(*text_buffer(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array([t.tobytes() for t in terms], pa.binary())],
                                         names=["quality", "terms"])


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1500, dimensions: int = 48,
                neighbours: int = 15) -> QualityModel | None:
    """Learn from the texts of ``docs`` that ``labels`` marks (``doc_id``, ``quality`` 0 or 1).

    At most ``per_label`` documents of each label are used.  Returns None if there are none.
    """
    marked = sample_per_class(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
                              .distinct(), "quality", per_label)
    texts = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").dropDuplicates(["doc_id", "quality"])
    found = texts.select("quality", "text").mapInArrow(_terms, "quality int, terms binary").toPandas()
    if found.empty:
        return None
    found = found.sort_values(["terms", "quality"])  # the same order whatever order tasks end in
    terms = np.frombuffer(b"".join(found["terms"]), dtype=np.float32).reshape(len(found), -1)
    _, vectors = np.linalg.eigh(terms.T.astype(np.float64) @ terms) if len(terms) > terms.shape[1] else (None, None)
    if vectors is None:
        values, left = np.linalg.eigh(terms.astype(np.float64) @ terms.T)
        vectors = terms.T @ (left / np.sqrt(np.maximum(values, 1e-12)))
    model = QualityModel(vectors[:, -dimensions:].astype(np.float32), np.zeros(0), found["quality"].to_numpy(dtype=np.float64),
                         min(neighbours, len(found)))
    model.vectors = model.latent(terms)
    return model


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            scores = model.value.scores(*text_buffer(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores)],
                                             names=["doc_id", "held_out", "score"])

    return score


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.3) -> DataFrame:
    """Quality of each text of ``docs`` (``doc_id``, ``held_out``, ``text``).

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from
    ``threshold`` on).  A null text is scored as an empty one.  Without a model every score is 0.5.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", F.col("text").cast("string").alias("text"))
    scored = rows.drop("text").withColumn("score", F.lit(0.5)) if model is None else rows.mapInArrow(
        _score(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return score_quality(docs.withColumn("held_out", fold(5) == 0), fit_quality(docs, labels.where(fold(5) != 0)))
