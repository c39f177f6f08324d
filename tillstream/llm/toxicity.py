"""Severity of abusive language by cumulative-link ordinal regression.

A text's features are its words and the beginnings of its words, so that
inflected forms of a rare insult count together. All thresholds between the
grades 0, 1, 2, ... share one weight for each feature:
``P(grade > k) = 1 / (1 + exp(cut_k - score))``. The output is the expected
grade, and whether grade 0 is less likely than the others together.

Training reads a bounded number of labelled texts. Spark counts over them which
features come into question. How clearly a feature must speak for abuse to enter
the model depends on how many labels there are, so it is not fixed: models with
higher and lower bars judge texts that they have not seen, and the bar with the
fewest errors is taken.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.shared import stored

_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6)
_RUN = 64
#: Likelihood ratios tried as the least evidence of a feature; 0 lets every feature in that abusive texts hold more often.
_BARS = (0, 4, 8, 12, 16, 24, 32)


def _pieces(run: str) -> Iterator[str]:
    """Words and beginnings of five and six letters that may stand anywhere in a letter run without spaces."""
    for size in _BEGINNINGS[1:]:
        for i in range(len(run) - size + 1):
            yield run[i : i + size]
            yield run[i : i + size] + "*"


def features(text: str | None) -> Counter:
    """Counts of words (``clown``) and of beginnings of longer words (``clow*``).

    A run of ``_RUN`` or more letters is no single word but words written
    together, so each of its pieces counts.
    """
    counts: Counter = Counter()
    for word, n in Counter(_WORD.findall((text or "").lower())).items():
        if len(word) >= _RUN:
            for piece in _pieces(word):
                counts[piece] += n
            continue
        counts[word] += n
        for size in _BEGINNINGS:
            if len(word) > size:
                counts[word[:size] + "*"] += n
    return counts


@dataclass(frozen=True)
class SeverityModel:
    """Shared feature weights, the ascending cuts between grades, and the chance of a grade above 0 that counts as toxic."""

    weights: dict[str, float]
    cuts: tuple[float, ...]
    toxic_from: float = 0.5

    def chances(self, text: str | None) -> list[float]:
        """P(grade > k) for each cut k."""
        if not self.cuts:
            return []
        weights, score = self.weights, 0.0
        within_runs: Counter = Counter()
        for word, n in Counter(_WORD.findall((text or "").lower())).items():
            if len(word) >= _RUN:
                for piece in _pieces(word):
                    if piece in weights:
                        within_runs[piece] += n
                continue
            if word in weights:
                score += weights[word] * np.log1p(n)
            for size in _BEGINNINGS:
                if len(word) > size and (part := word[:size] + "*") in weights:
                    score += weights[part] * np.log1p(n)
        score += sum(weights[piece] * np.log1p(n) for piece, n in within_runs.items())
        return [float(1 / (1 + np.exp(min(cut - score, 500.0)))) for cut in self.cuts]


def _fit_cuts_and_weights(rows: list[tuple[int, dict[int, float]]], width: int, grades: int, penalty: float, steps: int):
    """Maximise the penalised likelihood with Adam; the gradients are those of the cumulative logistic link."""
    grade = np.array([g for g, _ in rows])
    row_of = np.concatenate([np.full(len(x), i) for i, (_, x) in enumerate(rows)] or [[]]).astype(int)
    col_of = np.concatenate([np.fromiter(x.keys(), int, len(x)) for _, x in rows] or [[]]).astype(int)
    value = np.concatenate([np.fromiter(x.values(), float, len(x)) for _, x in rows] or [[]])
    share = np.array([np.mean(grade > k) for k in range(grades)]).clip(1e-6, 1 - 1e-6)
    first = -np.log(share / (1 - share))
    # cuts = first gap, then positive gaps kept as logarithms
    params = np.concatenate([np.zeros(width), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, var = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, steps + 1):
        gaps = np.exp(params[width + 1 :])
        cuts = np.concatenate([params[width : width + 1], params[width] + np.cumsum(gaps)])
        score = np.bincount(row_of, weights=value * params[col_of], minlength=len(rows))
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        upper, lower = (1 / (1 + np.exp(np.clip(score - edges[grade + k], -500, 500))) for k in (1, 0))
        mass = np.maximum(upper - lower, 1e-12)
        d_score = upper + lower - 1
        d_cuts = np.zeros(grades + 2)
        np.add.at(d_cuts, grade + 1, upper * (1 - upper) / mass)
        np.add.at(d_cuts, grade, -lower * (1 - lower) / mass)
        d_cuts = d_cuts[1:-1]
        gradient = np.concatenate([
            np.bincount(col_of, weights=value * d_score[row_of], minlength=width) - penalty * params[:width],
            [d_cuts.sum()],
            gaps * np.cumsum(d_cuts[::-1])[::-1][1:],
        ]) / len(rows)
        mean, var = 0.9 * mean + 0.1 * gradient, 0.999 * var + 0.001 * gradient**2
        params = params + 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(var / (1 - 0.999**t)) + 1e-8)
    gaps = np.exp(params[width + 1 :])
    return params[:width], np.concatenate([params[width : width + 1], params[width] + np.cumsum(gaps)])


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, grade_col: str, max_texts: int) -> DataFrame:
    """``(text, grade)`` of about ``max_texts`` labelled ids (all, if fewer), chosen by a hash of the id.

    An id with several labels takes the highest, one with several texts the
    text of the smallest hash; ids or labels that are null are left out.
    """
    graded = labels.select(labels[id_col].alias("id"), labels[grade_col].cast("int").alias("grade")).where("id IS NOT NULL AND grade >= 0")
    graded = graded.groupBy("id").agg(F.max("grade").alias("grade"))
    total = graded.count()
    if total > max_texts:
        share = int(max_texts / total * (1 << 32))
        graded = graded.where(F.xxhash64("id").bitwiseAND(F.lit((1 << 32) - 1)) < share)
    # max_texts bounds the broadcast side, so texts without a chosen label leave the plan at the scan
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(graded), "id")
    one = texts.groupBy("id", "grade").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    return stored(one.select("text", "grade"), "labelled-sample")


def _spread(rows: list[tuple[int, dict[int, float]]], levels: int) -> list[tuple[int, dict[int, float]]]:
    """Turn flags 0 and 1 into grades: flagged texts in equal parts by their amount of telling features."""
    amounts = [sum(x.values()) for grade, x in rows if grade]
    edges = np.quantile(amounts, np.arange(1, levels) / levels)
    return [(1 + int(np.searchsorted(edges, sum(x.values()), "right")) if grade else 0, x) for grade, x in rows]


def _evidence(toxic: np.ndarray, clean: np.ndarray, share: float, min_texts: int) -> np.ndarray:
    """Likelihood ratio of each feature for being more frequent in toxic texts; -1 if it is not, or is in too few of them."""
    n = toxic + clean
    telling = (toxic >= min_texts) & (toxic > n * max(share, 0.5))
    t, c, n = (x[telling] for x in (toxic, clean, n))
    ratio = np.full(len(toxic), -1.0)
    ratio[telling] = 2 * (t * np.log(t / (n * share)) + c * np.log(np.maximum(c, 1) / (n * (1 - share))))
    return ratio


def _folds(keys: np.ndarray, toxic: np.ndarray, folds: int) -> np.ndarray:
    """A part from 0 for each text; both verdicts are dealt evenly, and texts of one key share a part."""
    part = np.zeros(len(keys), int)
    for verdict in (True, False):
        part[toxic == verdict] = np.unique(keys[toxic == verdict], return_inverse=True)[1]
    return part % min(folds, *(part[toxic == verdict].max() + 1 for verdict in (True, False)))


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
    levels: int = 3,
    max_texts: int = 8_000,
    max_features: int = 50_000,
    min_texts: int = 2,
    folds: int = 5,
    penalty: float = 0.05,
    steps: int = 400,
) -> SeverityModel:
    """Fit on about ``max_texts`` labelled texts.

    ``grade_col`` of ``labels`` holds whole numbers from 0. If they only say
    yes or no, the flagged texts are spread over ``levels`` grades by how much
    telling language they hold. A feature can enter the model if at least
    ``min_texts`` texts with grades above 0 hold it, since one in a single
    text cannot be tried on another, and if such texts hold it more often than
    others. The evidence it needs besides, and the chance from which a text
    is toxic, are those with the fewest errors on texts left out of the fit,
    each of ``folds`` parts in turn. ``max_features`` bounds what is read
    back. If no text has a grade above 0, or all have, the model has no cuts
    and predicts nothing.
    """
    rows = labelled_sample(docs, labels, id_col, text_col, grade_col, max_texts)

    def count_features(batches):
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, grade in zip(batch["text"], batch["grade"]):
                (toxic if grade.as_py() else clean).update(features(text.as_py()).keys())
            names = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_pydict({
                "feature": pa.array(names, pa.string()),
                "toxic": pa.array([toxic[name] for name in names], pa.int64()),
                "clean": pa.array([clean[name] for name in names], pa.int64()),
            })

    if rows.select(F.col("grade") > 0).distinct().count() < 2:
        return SeverityModel({}, ())
    # wider than what the model takes: a feature may speak for abuse in most parts and not in all together
    counted = (
        rows.mapInArrow(count_features, "feature string, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= min_texts) & (F.col("clean") < 4 * F.col("toxic")))
    )
    chosen = counted.orderBy((F.col("toxic") - F.col("clean")).desc(), "feature").limit(max_features).select("feature").collect()
    names = sorted(r["feature"] for r in chosen)
    place = {name: i for i, name in enumerate(names)}

    def known_features(batches):
        for batch in batches:
            kept = [{place[f]: n for f, n in features(text.as_py()).items() if f in place} for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "grade": batch["grade"],
                "key": pa.array([zlib.crc32((text.as_py() or "").encode()) for text in batch["text"]], pa.int64()),
                "places": pa.array([list(x.keys()) for x in kept], pa.list_(pa.int32())),
                "counts": pa.array([list(x.values()) for x in kept], pa.list_(pa.int32())),
            })

    sample = rows.mapInArrow(known_features, "grade int, key long, places array<int>, counts array<int>").collect()
    examples = [(r["grade"], {p: float(np.log1p(n)) for p, n in zip(r["places"], r["counts"])}) for r in sample]
    toxic = np.array([grade > 0 for grade, _ in examples])
    part = _folds(np.array([r["key"] for r in sample]), toxic, folds)

    def evidence(used: np.ndarray) -> np.ndarray:
        held = [
            np.bincount([p for i in np.flatnonzero(used & (toxic == verdict)) for p in examples[i][1]] or np.zeros(0, int), minlength=len(names))
            for verdict in (True, False)
        ]
        return _evidence(*held, toxic[used].mean(), min_texts)

    def fit(used: np.ndarray, known: np.ndarray):
        """Weights of all features, 0 for those not ``known``, and the cuts."""
        column = {int(p): i for i, p in enumerate(known)}
        seen = [(examples[i][0], {column[p]: x for p, x in examples[i][1].items() if p in column}) for i in np.flatnonzero(used)]
        grades = max(grade for grade, _ in seen)
        if grades == 1 and levels > 1:
            seen = _spread(seen, levels)
            grades = max(grade for grade, _ in seen)
        weights = np.zeros(len(names))
        weights[known], cuts = _fit_cuts_and_weights(seen, len(known), grades, penalty, steps)
        return weights, cuts

    everything = np.ones(len(examples), bool)
    scores = {bar: np.zeros(len(examples)) for bar in _BARS}  # of each text by a model that has not seen it
    for k in range(part.max() + 1 if part.any() else 0):
        used = part != k
        found = evidence(used)
        for bar in _BARS:
            if (known := np.flatnonzero(found >= bar)).size:
                weights, _ = fit(used, known)
                for i in np.flatnonzero(~used):
                    scores[bar][i] = sum(weights[p] * x for p, x in examples[i][1].items())
    errors = {bar: int(np.sum((scores[bar] > _best_border(scores[bar], toxic)) != toxic)) for bar in _BARS}
    bar = min(_BARS, key=lambda b: (errors[b], -b))
    known = np.flatnonzero(evidence(everything) >= bar)
    weights, cuts = fit(everything, known)
    border = _best_border(scores[bar] - cuts[0], toxic)
    return SeverityModel({names[p]: float(weights[p]) for p in known}, tuple(map(float, cuts)), float(1 / (1 + np.exp(-border))))


def _best_border(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The score that splits toxic from clean texts with the fewest errors, in the middle of its gap."""
    order = np.argsort(scores, kind="stable")
    ranked = scores[order]
    errors = np.cumsum(np.where(toxic[order], 1, -1))[:-1]
    errors = np.where(np.diff(ranked) > 0, errors, len(scores))
    if not len(errors) or errors.min() == len(scores):
        return 0.0
    at = int(np.argmin(errors))
    return float((ranked[at] + ranked[at + 1]) / 2)


def severity(text: Column | str, model: SeverityModel) -> Column:
    """Struct of ``severity`` (expected grade) and ``toxic`` (a grade above 0 is likely enough).

    A null or empty text has no features and gets the grade of such texts; a
    model without cuts gives severity 0 and never ``toxic``.
    """

    @F.arrow_udf("severity double, toxic boolean")
    def grade(texts: pa.Array) -> pa.Array:
        chances = [model.chances(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([sum(p) for p in chances], pa.float64()), pa.array([bool(p) and p[0] > model.toxic_from for p in chances], pa.bool_())],
            names=["severity", "toxic"],
        )

    return grade(text)
