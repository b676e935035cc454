"""Language identification with string kernels.

Texts are compared by the byte sequences of one to four letters that both contain (a blended
spectrum kernel on presence, normalised).  A ridge regression per language is trained on the
Nystroem features of a sample: similarities to a few landmark texts.  As the kernel is linear in
the presence vector, landmarks and coefficients fold into one matrix, and a batch of texts is
scored by one matrix product.  Long texts are scored a window at a time and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.llm.tables import fold, read_table, sample_per_class
from cityframe.llm.text import LOWER, mix, ngram_cells, text_buffer, text_slices

CELLS = 1 << 13
WINDOW_BYTES = 4096
#: ASCII letters in lower case and all other bytes as they are; the rest of ASCII is a space.
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def presence(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which n-gram cells each window of each row holds, the window's row and its length."""
    data = _LETTERS[data]
    sizes = np.diff(offsets)
    per_row = -(-sizes // window)
    row = np.repeat(np.arange(len(sizes)), per_row)
    number = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    length = np.minimum(window, sizes[row] - number * window)
    owner = np.repeat(np.arange(len(row)), length)
    held = np.zeros((len(row), CELLS), dtype=bool)
    for size in (1, 2, 3, 4):
        cells = ngram_cells(data, size, CELLS)
        inside = owner[:len(cells)] == owner[size - 1:]
        held[owner[:len(cells)][inside], cells[inside]] = True
    return held, row, length


@dataclass
class LanguageModel:
    """Names of the learned languages and, for each, a weight per n-gram cell and a constant."""

    names: list[str]
    weights: np.ndarray
    constants: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One value per row and language; the largest marks the language."""
        held, row, length = presence(data, offsets)
        norm = np.sqrt(np.maximum(held.sum(axis=1), 1))
        by_window = (held.astype(np.float32) @ self.weights) / norm[:, None] + self.constants
        total = np.zeros((len(offsets) - 1, len(self.names)))
        np.add.at(total, row, by_window * length[:, None])
        return total / np.maximum(np.diff(offsets), 1)[:, None]


def train(held: np.ndarray, names: np.ndarray, landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """One-versus-rest kernel ridge regression on the Nystroem features of presence vectors."""
    known = sorted(set(names))
    x = held.astype(np.float64)
    x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    chosen = x[np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int)]
    values, vectors = np.linalg.eigh(chosen @ chosen.T)
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = x @ chosen.T @ whiten
    targets = np.where(names[:, None] == np.array(known), 1.0, -1.0)
    centre, middle = features.mean(axis=0), targets.mean(axis=0)
    features = features - centre
    solved = np.linalg.solve(features.T @ features + ridge * len(x) * np.eye(features.shape[1]), features.T @ (targets - middle))
    return LanguageModel(known, (chosen.T @ whiten @ solved).astype(np.float32), middle - centre @ solved)


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The presence vector of one part of each text.  Lengths vary, as those of texts do."""
    for batch in text_slices(batches):
        data, offsets = text_buffer(batch.column("text"))
        seed = mix(offsets[1:].astype(np.uint64) + np.uint64(1)).astype(np.float64) / 2**64
        sizes = np.diff(offsets)
        length = np.minimum(sizes, (32 * (WINDOW_BYTES / 32) ** seed).astype(np.int64))
        begin = offsets[:-1] + ((sizes - length) * ((seed * 1009) % 1)).astype(np.int64)
        parts = [data[b:b + n] for b, n in zip(begin, length)]
        held, row, _ = presence(np.concatenate(parts), np.concatenate(([0], np.cumsum(length))))
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row)),
                                          pa.array([np.packbits(h).tobytes() for h in held], pa.binary())], names=["lang", "held"])


def fit_languages(labelled: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``): at most ``per_language`` texts of each language.

    Returns None if there is nothing to learn from.
    """
    rows = labelled.where("text is not null and text != '' and lang is not null").select("doc_id", "lang")
    chosen = sample_per_class(rows, "lang", per_language).select("doc_id", "lang").distinct()
    texts = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    found = texts.select("lang", "text").mapInArrow(_training_windows, "lang string, held binary").toPandas()
    if found.empty:
        return None
    found = found.sort_values(["held", "lang"])  # the same order whatever order tasks end in
    held = np.unpackbits(np.frombuffer(b"".join(found["held"]), dtype=np.uint8).reshape(len(found), -1), axis=1)
    return train(held, found["lang"].to_numpy(dtype=str))


def _predict(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: LanguageModel = model.value
        stranger = 2 / len(languages.names) - 1  # what a text gets that has nothing in common with those learned from
        for batch in text_slices(batches):
            scores = languages.scores(*text_buffer(batch.column("text")))
            best = scores.argmax(axis=1)
            odds = np.exp(4 * (scores - scores.max(axis=1, keepdims=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.array(languages.names, dtype=object)[best], pa.string()),
                 pa.array(1 / odds.sum(axis=1)), pa.array((scores.max(axis=1) - stranger) / max(1 - stranger, 1e-9) if stranger < 1 else np.ones(len(scores)))], names=["row", "lang_pred", "score", "fit"])

    return predict


def identify_languages(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """The language of each text of ``docs``, next to the columns that ``keep`` names.

    Adds ``lang_pred``, ``score`` (0 to 1: how clearly it beats the other languages) and ``fit`` (nearly 1
    for texts like those learned from, nearly 0 for texts in none of several languages).  A null text or
    one without letters is ``und`` with score 0 and fit -1, as is every text if ``model`` is None.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select(*keep, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(-1.0).alias("fit"))
    rows = docs.select(F.struct(*[F.col(c) for c in keep], has_letter.alias("_letter")).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model)), f"row {kind}, lang_pred string, score double, fit double")
    letter = F.col("row._letter")
    return found.select(*[F.col("row").getField(c).alias(c) for c in keep],
                        F.when(letter, F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(letter, F.col("score")).otherwise(0.0).alias("score"),
                        F.when(letter, F.col("fit")).otherwise(-1.0).alias("fit"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(fold(3) != 1))
    return identify_languages(docs.withColumn("held_out", fold(3) == 1), model, ["doc_id", "held_out"])
