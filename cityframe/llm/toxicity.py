"""Toxic texts, found by a classifier that doesn't mind which group of people a text mentions.

Insults come in many forms of few stems, so a text is described by how often its words and their
beginnings occur.  Labelled texts train a logistic regression.  Where one of their sentences
mentions an identity, such as a faith or a nation, the identity is swapped for others of its kind,
and training is penalised for every change of the score that the swap causes.  Without that,
groups that are insulted often would come to look like insults themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.llm.tables import fold, read_table, sample_per_class
from cityframe.llm.text import LOWER, mix, text_buffer, text_slices

#: Identities that can stand for each other in a sentence, a kind per line.
IDENTITIES = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic", "sikh"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics", "sikhs"),
    ("african", "american", "arab", "asian", "chinese", "european", "french", "german", "indian", "mexican", "russian", "turkish"),
    ("black", "white", "brown"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "heterosexual"),
    ("woman", "man"), ("women", "men"), ("female", "male"), ("girl", "boy"), ("girls", "boys"),
    ("immigrant", "refugee", "native", "foreigner"), ("immigrants", "refugees", "natives", "foreigners"),
    ("blind", "deaf", "disabled", "autistic"), ("old", "young"),
)

_CELL_BITS = 20
#: Beginnings of words that count as features, in bytes.
_BEGINNINGS = range(3, 9)
_LETTER = np.ones(257, dtype=bool)
_LETTER[:0x41] = _LETTER[0x5B:0x61] = _LETTER[0x7B:0x80] = _LETTER[256] = False


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and count of each feature of the rows: words and beginnings of words, hashed to cells."""
    letters = _LETTER[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = np.flatnonzero(letters & (edge[:-1] | ~np.concatenate(([False], letters[:-1]))))
    ends = np.flatnonzero(letters & (edge[1:] | ~np.concatenate((letters[1:], [False])))) + 1
    length, row = ends - begins, np.searchsorted(offsets, begins, side="right") - 1
    folded = np.concatenate((LOWER[data], np.zeros(64, dtype=np.uint8))).astype(np.uint64)
    code, keys = np.zeros(len(begins), dtype=np.uint64), []
    for k in range(32):  # longer words count by their first 32 bytes
        longer = length > k
        if not longer.any():
            break
        code[longer] = (code[longer] ^ folded[begins[longer] + k]) * np.uint64(0x100000001B3) + np.uint64(1)
        if k + 1 in _BEGINNINGS:
            keys.append((row[longer], code[longer]))
    keys.append((row, code ^ np.uint64(0xABCD)))
    row, code = (np.concatenate(part) for part in zip(*keys))
    both, counts = np.unique(row.astype(np.int64) << _CELL_BITS | (mix(code) >> np.uint64(64 - _CELL_BITS)).astype(np.int64),
                             return_counts=True)
    return both >> _CELL_BITS, both & ((1 << _CELL_BITS) - 1), counts


def _swaps(identities: Sequence[Sequence[str]]):
    """Returns the sentences of a text that mention an identity, each beside itself with another of its kind."""
    others = {term: [o for o in kind if o != term] for kind in identities for term in kind}
    mention = re.compile(r"\b(" + "|".join(map(re.escape, sorted(others, key=len, reverse=True))) + r")\b", re.IGNORECASE) if others else None

    def swaps(text: str) -> Iterator[tuple[str, str]]:
        for sentence in re.split(r"[.!?\n]+", text) if mention else ():
            terms = {m.lower() for m in mention.findall(sentence)}
            for term in sorted(terms):
                for other in others[term]:
                    yield sentence, re.sub(rf"\b{re.escape(term)}\b", other, sentence, flags=re.IGNORECASE)

    return swaps


def _examples(identities: Sequence[Sequence[str]]):
    """Features of each labelled text, and how they change in its sentences with swapped identities."""

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        swaps = _swaps(identities)
        for batch in text_slices(batches, max_bytes=1 << 20):
            rows = []
            row, cell, count = text_features(*text_buffer(batch.column("text")))
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            for toxic, a, b in zip(batch.column("toxic").to_pylist(), bounds, bounds[1:]):
                rows.append((toxic, cell[a:b].astype(np.int32).tobytes(), _weight(count[a:b]).tobytes()))
            sentences = [s for text in batch.column("text").to_pylist() for pair in swaps(text or "") for s in pair]
            row, cell, count = text_features(*text_buffer(pa.array(sentences, pa.string())))
            keys, place = np.unique(row // 2 << _CELL_BITS | cell, return_inverse=True)
            change = np.zeros(len(keys), dtype=np.float32)
            np.add.at(change, place, np.where(row % 2 == 0, _weight(count), -_weight(count)))
            keys, change = keys[change != 0], change[change != 0]
            bounds = np.searchsorted(keys >> _CELL_BITS, np.arange(len(sentences) // 2 + 1))
            cell = (keys & ((1 << _CELL_BITS) - 1)).astype(np.int32)
            rows += {(None, cell[a:b].tobytes(), change[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                             names=["toxic", "cells", "weights"])

    return examples


def _weight(counts: np.ndarray) -> np.ndarray:
    return np.log1p(counts).astype(np.float32)


@dataclass
class ToxicityModel:
    """Chosen cells in ascending order, the factor of each, and the constant."""

    cells: np.ndarray
    factors: np.ndarray
    constant: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, cell, count = text_features(data, offsets)
        at = np.minimum(np.searchsorted(self.cells, cell), len(self.cells) - 1)
        factor = np.where(self.cells[at] == cell, self.factors[at], 0)
        return _chance(np.bincount(row, factor * _weight(count), minlength=len(offsets) - 1) + self.constant)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1500, features: int = 1024, ridge: float = 0.1,
                 fairness: float = 10.0, identities: Sequence[Sequence[str]] = IDENTITIES) -> ToxicityModel | None:
    """Learn from the texts of ``docs`` that ``labels`` marks (``doc_id``, ``toxic`` 0 or 1).

    At most ``per_label`` documents of each label are used, each as a whole.  ``features`` words
    and beginnings of words that tell the labels apart best are weighed.  ``fairness`` is the price
    of a squared change of the score when an identity is swapped for another of its kind in
    ``identities``; 0 trains without swaps.  Returns None unless both labels occur.
    """
    marked = sample_per_class(labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                              .distinct(), "toxic", per_label)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(marked), "doc_id").dropDuplicates(["doc_id", "toxic"])
    found = texts.select("toxic", "text").mapInArrow(_examples(identities if fairness else ()),
                                                     "toxic int, cells binary, weights binary").toPandas()
    found = found.sort_values(["toxic", "cells", "weights"])  # the same order whatever order tasks end in
    known = found["toxic"].notna().to_numpy()
    label = found["toxic"][known].to_numpy(dtype=np.float64)
    if len(np.unique(label)) < 2:
        return None
    cells = [np.frombuffer(c, dtype=np.int32) for c in found["cells"]]
    held = [np.bincount(np.concatenate([c for c, t in zip(cells, found["toxic"]) if t == k]), minlength=1 << _CELL_BITS)
            / (label == k).sum() for k in (0, 1)]
    share = held[0] * (1 - label.mean()) + held[1] * label.mean()
    apart = np.abs(held[1] - held[0]) / np.sqrt(share * (1 - share) + 1 / len(label))
    chosen = np.sort(np.argsort(-apart, kind="stable")[:features])
    table = np.zeros((len(found), len(chosen) + 1))
    for line, cell, weight in zip(table, cells, found["weights"]):
        at = np.minimum(np.searchsorted(chosen, cell), len(chosen) - 1)
        inside = chosen[at] == cell
        line[at[inside]] = np.frombuffer(weight, dtype=np.float32)[inside]
    texts, swapped = table[known], table[~known]
    texts[:, -1] = 1
    penalty = fairness * swapped.T @ swapped + np.diag(np.append(np.full(len(chosen), ridge), 1e-3))
    factors = np.zeros(len(chosen) + 1)
    for _ in range(25):  # Newton's method on a convex loss
        chance = _chance(texts @ factors)
        step = np.linalg.solve((texts * (chance * (1 - chance))[:, None]).T @ texts + penalty,
                               texts.T @ (chance - label) + penalty @ factors)
        factors -= step
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(chosen, factors[:-1], float(factors[-1]))


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"),
                                              pa.array(model.value.scores(*text_buffer(batch.column("text"))))],
                                             names=["doc_id", "held_out", "score"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """Toxicity of each whole text of ``docs`` (``doc_id``, ``held_out``, ``text``).

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more toxic)
    and ``predicted`` (1 from ``threshold`` on).  A null text is scored as an empty one.  Without a
    model every score is 0.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", F.col("text").cast("string").alias("text"))
    scored = rows.drop("text").withColumn("score", F.lit(0.0)) if model is None else rows.mapInArrow(
        _score(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return score_toxicity(docs.withColumn("held_out", fold(5) == 0), fit_toxicity(docs, labels.where(fold(5) != 0)))
