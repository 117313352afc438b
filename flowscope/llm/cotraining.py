"""A quality classifier trained from two views that teach each other.

One view sees the text, as character trigrams and layout; the other sees only
the document's metadata. Each is a logistic regression. Both start from
the labelled documents; then, round by round, each view looks through all other
documents and labels those it is surest about, and the other view learns from
them. At the end both are calibrated on labelled documents held back from
training, and their log odds are added up.

Only labelled documents and the few surest ones of each round ever reach the
driver; all else is scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEXT_BUCKETS = 2048
META_BUCKETS = 64
COLUMNS = ["text", "lang", "source", "n_chars"]


def text_view(text: str | None) -> np.ndarray:
    """Shares of hashed byte trigrams, as square roots (so that their squares add up
    to 1); then shares of blanks, line breaks, digits, capitals and signs, and of
    repeated neighbour words and distinct words."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(data, minlength=256) / max(1, len(data))
    wide, words = data.astype(np.uint32), (text or "").split()
    grams = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(21)
    digits, capitals, signs = counts[48:58].sum(), counts[65:91].sum(), counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    again = sum(map(str.__eq__, words, words[1:])) / max(1, len(words))
    distinct = len(set(words)) / np.sqrt(len(words)) / 10 if words else 0
    shares = [5 * counts[32], 10 * counts[10], 5 * digits, 5 * capitals, 5 * signs, again, distinct]
    return np.append(np.sqrt(np.bincount(grams, minlength=TEXT_BUCKETS) / max(1, len(grams))), shares).astype(np.float32)


def meta_view(lang: str | None, source: str | None, n_chars: int | None) -> np.ndarray:
    """Language and source, hashed, and the length on record."""
    named = np.zeros(META_BUCKETS)
    for name in (f"lang {lang}", f"source {source}"):
        named[sum(name.encode()) % META_BUCKETS] += 0.2
    return np.append(named, [np.log1p(max(0, n_chars or 0)) / 10, n_chars is None]).astype(np.float32)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, start: np.ndarray | None = None, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias by accelerated gradient descent."""
    w = np.zeros(x.shape[1] + 1, np.float32) if start is None else start.copy()
    weight = (weight / weight.sum()).astype(np.float32)
    rate = 4 / max(1e-6, float(weight @ (np.einsum("ij,ij->i", x, x) + 1)))
    ahead, before = w.copy(), w
    for step in range(steps):
        off = weight * (1 / (1 + np.exp(-log_odds(x, ahead))) - y)
        w = ahead - rate * (np.append(off @ x, off.sum()) + penalty * ahead)
        ahead, before = w + step / (step + 3) * (w - before), w
    return w.astype(np.float32)


def log_odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass
class Model:
    """Weights of both views, their calibration (slope, offset), and the labels' prior log odds."""

    weights: list[np.ndarray]
    calibration: list[tuple[float, float]]
    prior: float

    def views(self, x: list[np.ndarray]) -> list[np.ndarray]:
        """Calibrated log odds by each view."""
        return [a * log_odds(v, w) + b for v, w, (a, b) in zip(x, self.weights, self.calibration, strict=True)]


class CoTraining:
    """Two views that learn from labelled rows and from each other.

    A fifth of the labelled rows is held back for calibration.
    """

    def __init__(self, views: list[np.ndarray], label: np.ndarray):
        held = np.arange(len(label)) % 5 == 0
        if len(np.unique(label[held])) < 2 or len(np.unique(label[~held])) < 2:
            held = train = np.ones(len(label), bool)
        else:
            train = ~held
        self.label, self.held = label, (label[held], [x[held] for x in views])
        self.known = [(x[train], label[train]) for x in views]
        self.taught: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
        self.weights: list = [None, None]

    def fit(self) -> None:
        for v, (x, y) in enumerate(self.known):
            more = self.taught[v]
            weight = np.append(np.ones(len(y)), np.full(sum(len(y) for _, y in more), 0.5))
            self.weights[v] = fit_logistic(np.concatenate([x, *(x for x, _ in more)]), np.concatenate([y, *(y for _, y in more)]).astype(np.float32), weight, self.weights[v])

    def teach(self, teacher: int, views: list[np.ndarray], y: np.ndarray) -> None:
        """Rows that view ``teacher`` is sure about, for the other one to learn from."""
        self.taught[1 - teacher].append((views[1 - teacher], y))

    def model(self) -> Model:
        calibration, (label, views) = [], self.held
        n = np.bincount(label, minlength=2)
        target = np.where(label == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))  # a few labels don't make anything certain
        for x, w in zip(views, self.weights, strict=True):
            odds = log_odds(x, w)
            scale = float(odds.std()) or 1.0
            a, b = fit_logistic((odds / scale)[:, None].astype(np.float32), target.astype(np.float32), np.ones(len(label)), steps=300)
            calibration.append((float(a) / scale, float(b)))
        good = (self.label == 1).sum() + 1
        return Model(self.weights, calibration, float(np.log(good / (len(self.label) - good + 2))))


def surest(odds: np.ndarray, most: int, sure: float) -> list[tuple[int, np.ndarray]]:
    """For each class, at most ``most`` rows that have a probability of at least ``sure``, surest first."""
    limit = np.log(sure / (1 - sure))
    ranked = [(y, strength, np.argsort(-strength, kind="stable")[:most]) for y, strength in ((1, odds), (0, -odds))]
    return [(y, top[strength[top] >= limit]) for y, strength, top in ranked]


def _view_rows(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> list[np.ndarray]:
    none = lambda s: s.astype(object).where(s.notna(), None)
    rows = list(zip(none(text), none(lang), none(source), none(n_chars), strict=True))
    return [np.stack([text_view(r[0]) for r in rows]), np.stack([meta_view(*r[1:]) for r in rows])]


FOUND = "teacher int, label int, strength double, text binary, meta binary"


def _packed(x: np.ndarray) -> list[bytes]:
    return [row.astype(np.float16).tobytes() for row in x]


def _unpacked(rows: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float16).reshape(len(rows), -1).astype(np.float32)


def sure_documents(docs: DataFrame, weights: list[np.ndarray], own: np.ndarray, most: int, sure: float) -> DataFrame:
    """The ``most`` documents of each class that each view is surest about, as rows of
    ``FOUND``. All documents are looked at but those named ``own`` and those
    without words; equal ones count once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], dict[bytes, tuple[float, bytes]]] = {(v, y): {} for v in (0, 1) for y in (0, 1)}
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                rows = batch.slice(low, 1024).to_pandas()
                rows = rows[~rows["doc_id"].isin(own)]
                if rows.empty:
                    continue
                views = _view_rows(*(rows[c] for c in COLUMNS))
                for v, x in enumerate(views):
                    odds = log_odds(x, weights[v])
                    for y, top in surest(odds, most, sure):
                        found = best[v, y]
                        found |= {t: (s, m) for t, s, m in zip(_packed(views[0][top]), np.abs(odds[top]).tolist(), _packed(views[1][top]), strict=True)}
                        best[v, y] = dict(sorted(found.items(), key=lambda f: (-f[1][0], f[0]))[:most])
        rows = [(*key, s, t, m) for key, found in best.items() for t, (s, m) in found.items()]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")]).astype({"teacher": "int32", "label": "int32", "strength": "float64"}), pa.schema([("teacher", pa.int32()), ("label", pa.int32()), ("strength", pa.float64()), ("text", pa.binary()), ("meta", pa.binary())]), preserve_index=False)

    found = docs.select(F.col("doc_id").cast("long"), *COLUMNS).where(r"text RLIKE '\\S'").mapInArrow(find, FOUND)
    place = F.row_number().over(Window.partitionBy("teacher", "label").orderBy(F.desc("strength"), "text"))
    return found.dropDuplicates(["teacher", "label", "text"]).withColumn("place", place).where(F.col("place") <= most).drop("place")


def train_quality_model(docs: DataFrame, labels: DataFrame, labelled: int = 4000, taught: int = 100, rounds: int = 3, sure: float = 0.97) -> Model | None:
    """Fit on at most ``labelled`` documents of ``labels`` (doc_id, quality), those
    with the lowest hashes of doc_id. None if they don't show both classes.

    In each of ``rounds`` rounds a view passes on at most ``taught`` of all other
    documents for each class, those it gives a probability of at least ``sure``.
    """
    ids = docs.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
    known = labels.where("quality IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").cast("int").alias("quality"))
    chosen = F.broadcast(known.join(ids, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))  # at most labelled rows

    @F.pandas_udf("text binary, meta binary")
    def views(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({k: _packed(v) for k, v in zip(("text", "meta"), _view_rows(text, lang, source, n_chars), strict=True)})

    picked = docs.select(F.col("doc_id").cast("long"), *COLUMNS).join(chosen, "doc_id")
    rows = picked.select("doc_id", "quality", views(*COLUMNS).alias("v")).select("doc_id", "quality", "v.*").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    if rows["quality"].nunique() < 2:
        return None
    training, own = CoTraining([_unpacked(rows[k]) for k in ("text", "meta")], rows["quality"].to_numpy()), rows["doc_id"].to_numpy()
    del rows
    for _ in range(rounds):
        training.fit()
        for (teacher, label), found in sure_documents(docs, training.weights, own, taught, sure).toPandas().groupby(["teacher", "label"]):
            training.teach(teacher, [_unpacked(found["text"]), _unpacked(found["meta"])], np.full(len(found), label))
    training.fit()
    return training.model()


def quality_scores(model: Model | None) -> Column:
    """A struct of text_score, meta_score and score for a row of documents: the
    probability of good quality by each view and by both. Without a model, and
    for a text that is null or has no words, the scores are null.
    """

    @F.pandas_udf("text_score double, meta_score double, score double")
    def scores(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        out = np.full((len(text), 3), np.nan)
        has_words = text.fillna("").str.strip().ne("").to_numpy()
        for low in range(0, len(text) if model else 0, 1024):
            part = slice(low, low + 1024)
            a, b = model.views(_view_rows(text[part], lang[part], source[part], n_chars[part]))
            odds = np.clip(np.stack([a, b, a + b - model.prior], axis=1), -50, 50)
            out[part] = 1 / (1 + np.exp(-odds))
        return pd.DataFrame(out, columns=["text_score", "meta_score", "score"]).astype(object).where(has_words[:, None] & ~np.isnan(out), None)

    return scores(*COLUMNS)


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5, **sizes: int) -> DataFrame:
    """Every row of ``docs`` with its scores and kept: whether score is at least ``least``.

    Documents without words are not kept. If the labels can't train a model,
    all others are. Columns of ``docs`` with the names of results are replaced.
    """
    model = train_quality_model(docs, labels, **sizes)
    names = ["text_score", "meta_score", "score"]
    scored = docs.drop(*names, "kept").withColumn("score", quality_scores(model))
    kept = F.coalesce(F.col("score") >= least, F.lit(False)) if model else F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return scored.select(*(f"`{c}`" for c in scored.columns if c != "score"), "score.*").withColumn("kept", kept)
