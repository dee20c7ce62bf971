"""Toxicity scores that see through disguised words.

Written words are taken as noisy copies of intended ones: letters replaced by
look-alike signs, drawn out, or set apart by spaces or dots. A disguised word
opens a lattice of readings, in which a gap between single letters may end a
word; Viterbi decoding under a language model of letters, and of frequent words
where there are gaps, picks the likeliest, and the restored words are scored. Word evidence comes from
labelled documents: full words and word beginnings that toxic ones have and
others lack.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.llm.texts import Numbering, documents, in_fold, slices
from cirrus.session import run_folder

# Letters that a sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
# Log probabilities of the channel: a sign for a letter, a sign put in between (one that looks like a letter: hardly
# ever), a letter drawn out.
SWAPPED, INSERTED, LOST, REPEATED = -1.0, -1.5, -8.0, -0.7
# Columns that hold a text's evidence while it is scored.
EVIDENCE = ("evidence_strongest", "evidence_further")
PREFIXES = range(4, 8)
# Words whose evidence a worker keeps; beyond that it starts again.
KEPT_WORDS = 600_000

_LETTERS = re.compile(r"[^\W\d_]+")
# A letter three times in a row, signs or digits inside a word, or a look-alike at its start.
_DISGUISED = re.compile(r"([^\W\d_])\1\1|[^\W\d_][\W\d_]*\d|[^\W\d_][\W_]+[^\W_]|[\d@$!|+€£(][^\W\d_]")
# What also occurs in plain words: a letter twice in a row, or a look-alike at the end.
_DOUBTFUL = re.compile(r"([^\W\d_])\1|[^\W\d_][@$!|+€£(]")
# At least three single letters, digits or look-alikes with a space or sign between them.
_SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|+€£(])(?:[ .\-_*](?:[^\W_]|[@$!|+€£(])){2,}(?![^\W_])")
_CLOSING = ".,;:!?|+()'\""
_CLOSING_ONLY = ".,;:?)'\""  # none that looks like a letter
_DOUBLE = re.compile(r"(.)\1+")
_BETWEEN = re.compile(r"[ .\-_*]")


class Letters:
    """Trigram model of the letters of words, with a start and an end."""

    def __init__(self, words: dict[str, int]):
        self.three: Counter = Counter()
        self.two: Counter = Counter()
        total = sum(words.values())
        self.words = {word: log(n / total) for word, n in words.items() if n}
        # A reading may take a double letter for a drawn-out one; the most frequent word with that spelling is meant.
        self.single = {_DOUBLE.sub(r"\1", word): word for word in sorted(self.words, key=self.words.get)}
        self.longest = max(map(len, words), default=0)
        for word, n in words.items():
            spelled = f"  {word}\n"
            for i in range(2, len(spelled)):
                self.three[spelled[i - 2 : i + 1]] += n
                self.two[spelled[i - 2 : i]] += n

    def log_p(self, before: str, letter: str) -> float:
        return log((self.three[before + letter] + 0.01) / (self.two[before] + 0.5))

    def word_log_p(self, word: str) -> float:
        spelled = f"  {word}\n"
        return sum(self.log_p(spelled[i - 2 : i], spelled[i]) for i in range(2, len(spelled)))


def _readings(written: str, letters: Letters) -> Iterator[tuple[float, str]]:
    """For each beginning of ``written`` (lower case) its log probability and the likeliest intended word behind it."""
    paths = {"  ": (0.0, "")}  # last two letters -> log probability and word so far
    previous = ""
    for sign in written:
        readings = [(sign, 0.0)] if sign.isalpha() else [(c, SWAPPED) for c in LOOK_ALIKES.get(sign, "")]
        skip = REPEATED if sign == previous else None if sign.isalpha() else LOST if sign in LOOK_ALIKES else INSERTED
        following: dict[str, tuple[float, str]] = {}
        for last, (p, word) in paths.items():
            steps = [(last[1] + c, p + cost + letters.log_p(last, c), word + c) for c, cost in readings]
            if skip is not None:
                steps.append((last, p + skip, word))
            for state, value, reached in steps:
                if state not in following or value > following[state][0]:
                    following[state] = (value, reached)
        paths, previous = following, sign
        yield max((p + letters.log_p(last, "\n"), word) for last, (p, word) in paths.items())


def restore(written: str, letters: Letters) -> str:
    """The likeliest intended word behind ``written`` (lower case); '' if every sign reads as noise."""
    word = ""
    for _, word in _readings(written, letters):
        pass
    return word


def restore_spaced(signs: str, letters: Letters) -> list[str]:
    """The likeliest intended words behind single ``signs`` with gaps, each of which may end a word."""
    best: list[tuple[float, int, str]] = [(0.0, 0, "")] + [(-inf, 0, "")] * len(signs)  # log probability, start and reading of the last word
    for start in range(len(signs)):
        # Drawn out or with noise, a word takes up to twice its letters.
        for end, (p, word) in enumerate(_readings(signs[start : start + 2 * letters.longest + 2], letters), start + 1):
            if word not in letters.words:
                word = letters.single.get(_DOUBLE.sub(r"\1", word), word)
            if word in letters.words:
                p += max(0.0, letters.words[word] - letters.word_log_p(word))
            best[end] = max(best[end], (best[start][0] + p, start, word))
    words, end = [], len(signs)
    while end:
        _, end, word = best[end]
        words.append(word)
    return words[::-1]


@dataclass
class ToxicityModel:
    """Evidence of full words (ending in a line feed) and word beginnings, and the curve from a text's evidence to its score."""

    letters: Letters
    evidence: dict[str, float]
    slopes: tuple[float, ...] = (0.0, 0.0)
    offset: float = 0.0


class WordEvidence:
    """Evidence of distinct written words, worked out once each."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.numbers, self.found = Numbering(), np.zeros(0)

    def _of(self, written: str) -> float:
        letters = self.model.letters
        if " " in written:  # single letters with gaps
            return self._strongest_of(restore_spaced(written.replace(" ", ""), letters))
        words = _LETTERS.findall(written)
        if _DISGUISED.search(written):
            words.append(restore(written.rstrip(_CLOSING), letters))
        found = self._strongest_of(words)
        if not found and _DOUBTFUL.search(written):
            found = self._strongest_of([restore(w, letters) for w in {written.rstrip(_CLOSING), written.rstrip(_CLOSING_ONLY)}])
        return found

    def _strongest_of(self, words: list[str]) -> float:
        evidence = self.model.evidence
        return max((evidence.get(part, 0.0) for w in words for part in (w + "\n", *[w[:n] for n in PREFIXES])), default=0.0)

    def strongest(self, texts: list[str | None]) -> np.ndarray:
        """For each text the strongest evidence of any word and the sum of the next two; 0 where words are lacking."""
        if len(self.numbers) > KEPT_WORDS:
            self.clear()
        found: list[int] = []
        ends = []
        for text in texts:
            lower = (text or "").lower()
            found += map(self.numbers.__getitem__, lower.split())
            found += [self.numbers[_BETWEEN.sub(" ", s)] for s in _SPACED.findall(lower) if _LETTERS.search(s)]
            ends.append(len(found))
        fresh = self.numbers.names[len(self.found) :]
        self.found = np.concatenate([self.found, np.fromiter(map(self._of, fresh), float, len(fresh))])
        values = self.found[np.array(found, np.int64)]
        best = np.zeros((len(texts), 2))
        for row, a, b in zip(best, [0, *ends], ends):
            told = np.sort(values[a:b][values[a:b] > 0])[-3:]
            row[:] = (told[-1], told[:-1].sum()) if len(told) else 0
        return best


def _with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    # A Python worker keeps the broadcast object, and with it the words it has met, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(WordEvidence(model))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = shared.value.strongest(batch.column("text").to_pylist())
            columns = [*batch.columns, *[pa.array(c, pa.float64()) for c in found.T]]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *EVIDENCE])

    return docs.mapInArrow(measure, T.StructType([*docs.schema.fields, *[T.StructField(c, T.DoubleType()) for c in EVIDENCE]]))


def learn_words(docs: DataFrame, labels: DataFrame, path: str, words: int = 40_000) -> ToxicityModel:
    """Evidence of words from every document (doc_id, text) that has a label (doc_id, toxic 0/1).

    The counts of all words are kept under ``path``. The letter model learns from
    the ``words`` most frequent ones. Rows with NULLs are left out.
    """
    spark = docs.sparkSession
    # Both sides grow with the corpus, so they are dealt by id; a text's different words take far less than the text.
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    told = docs.filter(F.col("text").isNotNull()).select("doc_id", F.array_join(found, " ").alias("words"))
    labelled = told.join(_known(labels).hint("merge"), "doc_id")
    # Every document also has the word '', whose counts are those of the documents.
    each = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.concat("words", F.lit(" ")), " "))).alias("word"))
    each.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).write.parquet(path)
    counts = spark.read.schema("word string, toxic long, all long").parquet(path)
    per_word = counts.filter("word <> ''")
    total = counts.filter("word = ''").first()
    n_toxic, n_clean = (total["toxic"], total["all"] - total["toxic"]) if total else (0, 0)

    frequent = per_word.orderBy(F.desc("all"), "word").limit(words).collect()
    model = ToxicityModel(Letters({r["word"]: r["all"] for r in frequent}), {})
    if not n_toxic or not n_clean:
        model.offset = 5.0 if n_toxic else -5.0
        return model
    parts = F.array(F.concat("word", F.lit("\n")), *[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in PREFIXES])
    per_part = per_word.select(F.explode(parts).alias("part"), "toxic", "all").filter(F.col("part").isNotNull())
    # Thirty imagined cases, as toxic as all documents, keep rare parts near no evidence.
    toxic_share = n_toxic / (n_toxic + n_clean)
    toxic, clean = F.sum("toxic") + 30 * toxic_share, F.sum("all") - F.sum("toxic") + 30 * (1 - toxic_share)
    ratio = F.log(toxic / clean) - log(n_toxic / n_clean)
    telling = per_part.groupBy("part").agg(ratio.alias("ratio")).filter(F.col("ratio") > 1)
    model.evidence = {r["part"]: r["ratio"] for r in telling.collect()}  # far fewer than all words
    return model


def _known(labels: DataFrame) -> DataFrame:
    return labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))


def measure(docs: DataFrame, model: ToxicityModel, path: str) -> DataFrame:
    """The evidence in every document (doc_id, text), worked out once and kept under ``path``."""
    found = _with_evidence(docs.select("doc_id", "text"), model).drop("text")
    found.write.parquet(path)
    return docs.sparkSession.read.schema(found.schema).parquet(path)


def learn_curve(model: ToxicityModel, measured: DataFrame, labels: DataFrame, path: str) -> None:
    """Fit the model's logistic curve to all ``measured`` documents that have a label, by Newton steps.

    Each step sums over the different cases, kept under ``path``. The slopes are
    held back a little, so that clean cuts stay finite.
    """
    if model.offset:  # only one label is known
        return
    cases = measured.join(_known(labels), "doc_id").groupBy("toxic", *EVIDENCE).agg(F.count("*").alias("n"))
    cases.write.parquet(path)
    cases = measured.sparkSession.read.schema(cases.schema).parquet(path)
    data = [*map(F.col, EVIDENCE), F.lit(1.0)]
    pairs = [(i, j) for i in range(len(data)) for j in range(i + 1)]
    hold = np.eye(len(data)) * 0.0003 * cases.agg(F.sum("n")).first()[0]
    w = np.zeros(len(data))
    for _ in range(30):
        told = sum((x * float(v) for x, v in zip(data, w)), F.lit(0.0))
        p = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), told))))
        at = cases.withColumn("p", p)
        off, spread = F.col("n") * (F.col("toxic") - F.col("p")), F.col("n") * F.col("p") * (1 - F.col("p"))
        sums = np.array(at.agg(*[F.sum(off * x) for x in data], *[F.sum(spread * data[i] * data[j]) for i, j in pairs]).first())
        bend = np.zeros((len(data), len(data)))
        for (i, j), value in zip(pairs, sums[len(data) :]):
            bend[i, j] = bend[j, i] = value
        step = np.clip(np.linalg.solve(bend + hold, sums[: len(data)] - hold @ w), -2, 2)
        w = w + step
        if np.abs(step).max() < 1e-9:
            break
    *slopes, model.offset = w.tolist()
    model.slopes = tuple(slopes)


def fit(docs: DataFrame, labels: DataFrame, path: str) -> ToxicityModel:
    """Learn from every document (doc_id, text) that has a label (doc_id, toxic 0/1).

    What is counted and measured is kept under ``path``. Without documents of both
    labels every document gets the same score.
    """
    model = learn_words(docs, labels, f"{path}/words")
    labelled = docs.filter(F.col("text").isNotNull()).join(_known(labels), "doc_id", "left_semi")
    learn_curve(model, measure(labelled, model, f"{path}/evidence"), labels, f"{path}/cases")
    return model


def likelihood(model: ToxicityModel) -> Column:
    """How likely a text with the measured evidence is toxic."""
    total = sum((F.col(c) * slope for c, slope in zip(EVIDENCE, model.slopes)), F.lit(model.offset))
    return 1 / (1 + F.exp(-total))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, how likely the whole ``text`` is toxic; a NULL text scores as one without words.

    Other columns are returned as they are; a column of that name is replaced.
    """
    return _with_evidence(docs.drop("score", *EVIDENCE), model).withColumn("score", likelihood(model)).drop(*EVIDENCE)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~in_fold(F.col("doc_id"), 5, 0))
    path = run_folder(spark, "toxicity")
    model = learn_words(docs, labels, f"{path}/words")
    measured = measure(docs, model, f"{path}/evidence")  # of labelled and other documents at once
    learn_curve(model, measured, labels, f"{path}/cases")
    return measured.withColumn("score", likelihood(model)).select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
