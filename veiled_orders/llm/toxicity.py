"""Toxicity scores from two character-level Kneser-Ney models, one of toxic and one of ordinary text.

Both models give a word's characters probabilities from up to ``ORDER - 1`` characters before
them. What a model hasn't seen often enough falls back to shared continuation counts: in how
many different surroundings a shorter string occurs anywhere in the corpus. A rare expression is
thus no evidence by itself. A word's evidence is its toxic less its ordinary log-likelihood,
divided by the root of its length; a text is as toxic as its most toxic word, so a long text
can't hide one.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiled_orders.llm.batches import free_worker_table, map_column, texts, worker_table
from veiled_orders.storage import checkpoint_root

#: Characters of the longest strings counted, the predicted one included.
ORDER = 6
DISCOUNT = 0.75
#: Labelled documents of each class that the models are fitted on, at most, by a hash of their ids.
FIT_DOCUMENTS = 4_000
#: Words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

_LETTERS = re.compile(r"[^\W\d_]+")


def _strings(word: str) -> Iterator[str]:
    """Each character of a marked ``word`` after its start, behind the context that predicts it."""
    marked = f"^{word}$"
    return (marked[max(0, end - ORDER) : end] for end in range(2, len(marked) + 1))


@dataclass
class Model:
    """Log-likelihood ratios of characters in context, and the line that turns evidence into a score."""

    ratios: dict[str, float]  # by context and character
    unseen: dict[str, float]  # by context, for characters that neither class has there
    slope: float = 0.0
    intercept: float = -math.inf

    def evidence(self, word: str) -> float:
        """Of a white-space delimited ``word``: the most that one of its runs of letters has."""
        found = 0.0
        for run in _LETTERS.findall(word.lower()):
            total = sum(self.ratios.get(s) or self.unseen.get(s[:-1], 0.0) for s in _strings(run))
            found = max(found, total / math.sqrt(len(run) + 1))
        return found


class _Evidence(dict):
    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = self.model.evidence(word)
        return found

    def of_text(self, text: str) -> float:
        return max(map(self.__getitem__, set(text.split())), default=0.0)


@dataclass
class SharedCounts:
    """How widespread strings are in the whole corpus: in how many different surroundings each occurs."""

    strings: dict[str, int]  # different characters before the string
    totals: dict[str, int]  # by context: the sum over all characters that follow it
    kinds: dict[str, int]  # by context: how many characters follow it


def substrings(words: set[str]) -> set[str]:
    """All parts of the marked ``words`` of two to ``ORDER`` characters."""
    text = "\n".join([f"^{word}$" for word in words])
    windows = {text[i : i + ORDER].partition("\n")[0] for i in range(len(text))}
    return {window[:n] for window in windows for n in range(2, len(window) + 1)}


def shared_counts(documents: DataFrame, needed: Iterable[str]) -> SharedCounts:
    """The counts that ``needed`` strings and what they fall back to have in all of ``documents``.

    Every string of the corpus is counted, and the counts are stored in the shared folder. Only what
    the needed strings ask for comes back, so the driver holds no more than their number.
    """
    spark = documents.sparkSession
    path = f"{checkpoint_root(spark)}/shared-counts-{uuid.uuid4().hex}"

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_table()
        for batch in batches:
            words: set[str] = set()
            for text in batch.column(0):  # one at a time: a list of them all would take as much memory again
                words.update(text.as_py().split())
            found = substrings({run for word in words for run in _LETTERS.findall(word.lower())})
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string())], names=["string"])

    distinct = texts(documents).select("text").mapInArrow(strings, "string string").distinct()
    distinct.groupBy(F.expr("substring(string, 2)").alias("string")).count().write.parquet(path)
    counts = spark.read.parquet(path)

    asked = {string[i:] for string in needed for i in range(1, len(string))}
    contexts = {string[:-1] for string in asked} | {""}
    context = F.expr("left(string, length(string) - 1)").alias("string")
    totals = counts.groupBy(context).agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("kinds"))

    def rows(table: DataFrame, of: set[str]) -> pa.Table:
        return table.join(spark.createDataFrame(pa.table({"string": pa.array(list(of), pa.string())})), "string").toArrow()

    own, above = rows(counts, asked), rows(totals, contexts)
    names = above["string"].to_pylist()
    return SharedCounts(
        dict(zip(own["string"].to_pylist(), own["count"].to_pylist())),
        dict(zip(names, above["total"].to_pylist())),
        dict(zip(names, above["kinds"].to_pylist())),
    )


def _ratios(counts: list[dict[str, int]], shared: SharedCounts) -> Model:
    """The model of ordinary (0) and toxic (1) string counts."""
    known: dict[str, float] = {}

    def fallback(string: str) -> float:
        """Probability of the last character after the others, by shared counts."""
        if string not in known:
            context = string[:-1]
            shorter = fallback(string[1:]) if context else 1 / max(1, shared.kinds.get("", 1))
            total = shared.totals.get(context, 0)
            own = max(shared.strings.get(string, 0) - DISCOUNT, 0)
            known[string] = (own + DISCOUNT * shared.kinds[context] * shorter) / total if total else shorter
        return known[string]

    seen = [(Counter(), Counter()) for _ in counts]
    for (total, kind), own in zip(seen, counts):
        for string, count in own.items():
            total[string[:-1]] += count
            kind[string[:-1]] += 1

    def probability(of: int, string: str) -> float:
        context, (total, kind) = string[:-1], seen[of]
        less = fallback(string[1:])
        if not total[context]:
            return less
        return (max(counts[of].get(string, 0) - DISCOUNT, 0) + DISCOUNT * kind[context] * less) / total[context]

    def left(of: int, context: str) -> float:
        total, kind = seen[of]
        return DISCOUNT * kind[context] / total[context] if total[context] else 1.0

    ratios = {s: math.log(probability(1, s) / probability(0, s)) for s in counts[0].keys() | counts[1].keys()}
    contexts = {s[:-1] for s in ratios}
    return Model(ratios, {c: math.log(left(1, c) / left(0, c)) for c in contexts})


def _line(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly ridged logistic regression, by Newton's method."""
    x = np.stack([evidence, np.ones(len(evidence))], axis=1)
    line, ridge = np.zeros(2), np.diag([1e-2, 1e-4])

    def loss(line: np.ndarray) -> float:
        z = x @ line
        return float(weight @ (np.logaddexp(0, z) - toxic * z) + line @ ridge @ line / 2)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - ridge @ line
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, slope)
        while loss(line + step) > loss(line) and np.abs(step).max() > 1e-9:
            step = step / 2
        line = line + step
    return float(max(line[0], 0.0)), float(line[1])


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Shared counts come from every text. The two models use ``FIT_DOCUMENTS`` labelled documents
    of each class at most, chosen by a hash of their ids. Three quarters of these give a first
    model, and the last quarter, which it hasn't seen, the line from evidence to score; the final
    model counts all. Rows with a NULL id or label are no labels. With labels of one class only,
    or none, every text scores 0.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = dict(known.groupBy("toxic").count().collect())
    if len(totals) < 2:
        return Model({}, {})
    order = F.xxhash64("doc_id")
    chosen = [
        known.where(F.col("toxic") == of).orderBy(order, "doc_id").limit(FIT_DOCUMENTS).select("doc_id", "toxic", (F.pmod(order, F.lit(4)) == 0).alias("late"))
        for of in (0, 1)
    ]
    sample = texts(documents).select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic", "late")

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_table()
        for batch in batches:
            words: dict[tuple[int, bool], Counter] = defaultdict(Counter)
            for text, toxic, late in zip(*(c.to_pylist() for c in batch.columns)):
                words[toxic, late].update(_LETTERS.findall(text.lower()))
            for (toxic, late), counted in words.items():
                found: Counter = Counter()
                for word, count in counted.items():
                    for string in _strings(word):
                        found[string] += count
                n = len(found)
                columns = [pa.array(found.keys(), pa.string()), pa.array([toxic] * n, pa.int32()), pa.array([late] * n), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["string", "toxic", "late", "count"])

    counted = sample.mapInArrow(strings, "string string, toxic int, late boolean, count long")
    counted = counted.groupBy("string", "toxic", "late").agg(F.sum("count").alias("count")).toArrow().to_pydict()
    early: list[dict[str, int]] = [{}, {}]
    every: list[Counter] = [Counter(), Counter()]
    for string, toxic, late, count in zip(*counted.values()):
        every[toxic][string] += count
        if not late:
            early[toxic][string] = count
    shared = shared_counts(documents, every[0].keys() | every[1].keys())
    unseen = evidence(sample.where("late"), _ratios(early, shared), keep=("toxic",)).toArrow()
    toxic = unseen["toxic"].to_numpy()
    model = _ratios(every, shared)
    if 0 < toxic.sum() < len(toxic):
        share = np.array([(toxic == of).sum() / totals[of] for of in (0, 1)])
        weight = share.min() / share  # a class that was thinned out more counts for more
        model.slope, model.intercept = _line(unseen["evidence"].to_numpy(), toxic, weight[toxic])
    else:  # too few labels to hold any back
        model.slope, model.intercept = 1.0, -3.0
    return model


def evidence(documents: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and the ``evidence`` of each whole text; none for a text without letters."""
    shipped, name = documents.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def found(column: pa.Array) -> list[pa.Array]:
        words = worker_table(f"evidence {name}", lambda: _Evidence(shipped.value))
        return [pa.array((words.of_text(text.as_py()) for text in column), pa.float64())]

    return map_column(texts(documents), "text", "evidence double", found, keep)


def score(documents: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and the ``score`` of each whole text, from 0 to 1; a higher one is likelier toxic.

    NULL texts count as empty and score as a text without any toxic word. One row per document.
    """
    line = F.lit(model.slope) * F.col("evidence") + F.lit(model.intercept)
    return evidence(documents, model, keep).select(*keep, (1 / (1 + F.exp(-line))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
