"""Toxicity scores from a logistic model with a counterfactual penalty.

The model reads words and word beginnings.  Where a labelled sentence names a
group of people, its twin names another group instead, and training penalises
any difference between the two scores.  A group's name therefore cannot carry
the verdict by itself, and neutral mentions stay neutral.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import map_slices, record_batch, staged, whole_text
from weekcast.llm.simhash import shingles
from weekcast.session import ship_with_tasks

#: Terms that name groups of people; terms of one line stand in for each other.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "african", "european", "arab", "indigenous"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrants", "refugees", "foreigners", "locals"],
    ["old", "young", "disabled", "deaf", "blind"],
]
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
BEGINNINGS = (4, 5, 6)
#: Words in a shingle when copies are looked for.
COPY_WORDS = 5
REMEMBERED = 1_000_000


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which also know unseen endings."""
    return [word + "$"] + [word[:n] for n in BEGINNINGS if len(word) >= n]


def twins(text: str, groups: list[list[str]]) -> Iterator[tuple[str, str]]:
    """Each identity term in a sentence of the text, with each term that can stand in its place."""
    for sentence in SENTENCE.findall(text):
        for word in set(WORD.findall(sentence)):
            for group in groups:
                if word in group:
                    yield from ((word, other) for other in group if other != word)


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def scorer(self) -> Callable[[str], float]:
        """Scores texts; keeps what each word has to say for as long as a task lasts."""
        weights, known = self.weights, {}

        def score(text: str) -> float:
            words = set(WORD.findall(text.lower()))
            if len(known) > REMEMBERED:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = [f for f in word_features(word) if f in weights]
            found = {f for word in words if known[word] for f in known[word]}
            return float(1 / (1 + np.exp(-self.bias - sum(weights[f] for f in sorted(found)))))

        return score


def _labelled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
              max_rows: int) -> DataFrame:
    """Texts and labels of at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Of copies, which mostly share their smallest shingle hash, one is kept: the
    words of a text copied many times would else pass for signs of its label.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    schema = pa.schema([("toxic", pa.int32()), ("text", pa.string()), ("mark", pa.int64())])

    def worker():
        def mark(batch: pa.RecordBatch) -> pa.RecordBatch:
            marks = [min((xxhash.xxh64_intdigest(s) >> 1 for s in shingles(t, COPY_WORDS)), default=0)
                     for t in batch.column(1).to_pylist()]
            return record_batch(schema, [batch.column(0), batch.column(1), marks])

        return mark

    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    found = texts.join(F.broadcast(chosen), "id").select("toxic", "text")  # max_rows small rows at most
    return (map_slices(found, worker, "toxic int, text string, mark long").groupBy("toxic", "mark")
            .agg(F.min_by("text", F.xxhash64("text")).alias("text")).select("toxic", "text"))


def _telling_features(sample: DataFrame, least_z: float, most: int) -> list[str]:
    """Features far more frequent in toxic texts than chance would have it, strongest first."""
    schema = pa.schema([("toxic", pa.int32()), ("features", pa.list_(pa.string()))])

    def worker():
        def split(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = (set(WORD.findall(t.lower())) for t in batch.column(1).to_pylist())
            return record_batch(schema, [batch.column(0), [sorted({f for w in ws for f in word_features(w)})
                                                           for ws in words]])

        return split

    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    seen = map_slices(sample, worker, "toxic int, features array<string>")
    counts = seen.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    z = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * max(rate * (1 - rate), 1e-9))
    return [r.feature for r in counts.select("feature", z.alias("z")).where(F.col("z") >= least_z)
            .orderBy(F.desc("z"), "feature").limit(most).collect()]


def _design(sample: DataFrame, features: list[str], groups: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled texts and twin differences as matrices over the chosen features.

    Each swap of two terms has one row, weighted by how often it occurs.
    """
    column = {f: i for i, f in enumerate(features)}
    schema = pa.schema([("toxic", pa.int32()), ("present", pa.list_(pa.int32())),
                        ("swaps", pa.list_(pa.string()))])

    def worker():
        def mark(batch: pa.RecordBatch) -> pa.RecordBatch:
            present, swaps = [], []
            for text in batch.column(1).to_pylist():
                text = text.lower()
                words = set(WORD.findall(text))
                present.append(sorted({column[f] for w in words for f in word_features(w) if f in column}))
                swaps.append(sorted({f"{a} {b}" for a, b in twins(text, groups)}))
            return record_batch(schema, [batch.column(0), present, swaps])

        return mark

    rows = map_slices(sample, worker, "toxic int, present array<int>, swaps array<string>").collect()
    x, d = np.zeros((len(rows), len(features))), []
    for i, row in enumerate(rows):
        x[i, row.present] = 1
    for swap, times in sorted(Counter(swap for row in rows for swap in row.swaps).items()):
        before, after = ({column[f] for f in word_features(w) if f in column} for w in swap.split())
        if before != after:
            change = np.zeros(len(features))
            change[list(after)] += 1
            change[list(before)] -= 1
            d.append(np.sqrt(times) * change)
    return x, np.array([r.toxic for r in rows], float), np.array(d).reshape(len(d), len(features))


def solve(x: np.ndarray, y: np.ndarray, changes: np.ndarray, *, shrink: float, penalty: float,
          steps: int = 30) -> tuple[np.ndarray, float]:
    """Newton's method for the penalised logistic loss; the bias is not shrunk."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    fixed = np.diag(np.r_[np.full(x.shape[1], shrink), 1e-3])
    fixed[:-1, :-1] += penalty * changes.T @ changes
    w = np.zeros(x1.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        gradient = x1.T @ (p - y) + fixed @ w
        curvature = (x1 * (p * (1 - p) + 1e-9)[:, None]).T @ x1 + fixed
        step = np.linalg.solve(curvature, gradient)
        w -= step / max(1.0, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows: int = 12_000, max_features: int = 400, least_z: float = 7.0,
                 shrink: float = 0.005, penalty: float = 10.0,
                 identity_terms: list[list[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` labelled documents and ``max_features`` words and beginnings.

    The features are those most typical of toxic texts, at least ``least_z``
    standard deviations above chance.  ``identity_terms`` lists single
    lower-case words for groups of people, those that can replace each other
    together.

    Labels without a document, null labels and null ids are left out; of
    contradicting labels toxic wins.  Without any toxic example every text gets
    the same low score.
    """
    sample = staged(_labelled(docs, labels, id_col, text_col, label_col, max_rows), "toxicity_sample")
    features = _telling_features(sample, least_z, max_features)
    x, y, changes = _design(sample, features, identity_terms)
    if not len(y):
        return ToxicityModel({}, -3.0)
    weights, bias = solve(x, y, changes, shrink=shrink, penalty=penalty)
    return ToxicityModel(dict(zip(features, weights.tolist(), strict=True)), bias)


def toxicity_score(model: ToxicityModel, text: str | Column) -> Column:
    """The text's score, 0 to 1; a null text scores as an empty one."""
    ship_with_tasks()

    def scores(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for part in parts:
            yield part.map(score).astype("float64")

    scores.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(scores, "double")(whole_text(text))


def training_labels(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The labels that a model may learn from; the other third is held out."""
    return labels.where(~held_out(id_col))


def held_out(id_col: str) -> Column:
    """Whether a document is kept for judging the model, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))
