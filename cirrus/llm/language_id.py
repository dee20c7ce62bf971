"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a word forwards and backwards and gives a
language distribution at every byte. It is trained in numpy by backpropagation
through time on words of labelled documents. Its state starts afresh at every
word, so a task runs it once per distinct word, however often the word occurs,
and a document's probabilities pool those of all its positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.llm.texts import Numbering, documents, in_fold, slices

UNDETERMINED = "und"
# Longest run of bytes that the network reads at once; longer words are read in pieces of this length.
MAX_STEPS = 24
# Words whose position sums a worker keeps; beyond that it starts again.
KEPT_WORDS = 600_000

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Direction:
    """Weights of one reading direction: input rows per byte, recurrent matrices and output matrix."""

    inputs: np.ndarray  # 256 x 3H: update gate, reset gate, candidate
    gates: np.ndarray  # H x 2H
    candidate: np.ndarray  # H x H
    out: np.ndarray  # H x K


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [a for d in (self.forward, self.backward) for a in (d.inputs, d.gates, d.candidate, d.out)] + [self.bias]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(d: Direction, data: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (steps x rows x H) after each byte of ``data`` (rows x steps)."""
    size = d.candidate.shape[0]
    h = np.zeros((data.shape[0], size), np.float32)
    states = np.empty((data.shape[1], *h.shape), np.float32)
    for t in range(data.shape[1]):
        x = d.inputs[data[:, t]]
        gates = _sigmoid(x[:, : 2 * size] + h @ d.gates)
        update, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(x[:, 2 * size :] + (reset * h) @ d.candidate)
        if trace is not None:
            trace.append((h, update, reset, new))
        h = h + update * (new - h)
        states[t] = h
    return states


def _back(d: Direction, data: np.ndarray, trace: list, states: np.ndarray, d_logits: np.ndarray) -> list[np.ndarray]:
    """Gradients of one direction's weights, given those of the logits (steps x rows x K)."""
    size = d.candidate.shape[0]
    g_in, g_gates, g_cand = np.zeros_like(d.inputs), np.zeros_like(d.gates), np.zeros_like(d.candidate)
    g_out = np.tensordot(states, d_logits, axes=((0, 1), (0, 1)))
    from_out = d_logits @ d.out.T
    dh = np.zeros_like(states[0])
    for t in reversed(range(data.shape[1])):
        h, update, reset, new = trace[t]
        dh = dh + from_out[t]
        d_new = dh * update * (1 - new * new)
        d_update = dh * (new - h) * update * (1 - update)
        d_mixed = d_new @ d.candidate.T
        d_reset = d_mixed * h * reset * (1 - reset)
        d_gates = np.concatenate([d_update, d_reset], axis=1)
        g_cand += (reset * h).T @ d_new
        g_gates += h.T @ d_gates
        np.add.at(g_in, data[:, t], np.concatenate([d_gates, d_new], axis=1))
        dh = dh * (1 - update) + d_mixed * reset + d_gates @ d.gates.T
    return [g_in, g_gates, g_cand, g_out]


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indices, bytes as rows) of the words of each length, so no row is padded."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield at, np.frombuffer(b"".join([words[i] for i in at]), np.uint8).reshape(-1, n)


def _logits(model: LanguageModel, data: np.ndarray) -> np.ndarray:
    ahead, behind = _read(model.forward, data), _read(model.backward, data[:, ::-1])[::-1]
    return ahead @ model.forward.out + behind @ model.backward.out + model.bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    words: list[str], langs: list[str], weights: list[float], hidden: int = 12, epochs: int = 4, rate: float = 0.02, seed: int = 7
) -> LanguageModel:
    """Fit the network to (word, language, weight) examples by Adam on every position's cross entropy."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(langs))
    k = len(languages)

    def fresh(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    def direction() -> Direction:
        return Direction(fresh(256, 3 * hidden), fresh(hidden, 2 * hidden), fresh(hidden, hidden), fresh(hidden, k))

    model = LanguageModel(languages, direction(), direction(), np.zeros(k, np.float32))
    if k < 2:
        return model
    examples = [w.encode()[:MAX_STEPS] for w in words]
    label = np.searchsorted(languages, langs)
    weight = np.asarray(weights, np.float32)
    batches = [(at[i : i + 256], rows[i : i + 256]) for at, rows in _by_length(examples) for i in range(0, len(at), 256)]
    params = model.parameters()
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for epoch in range(epochs):
        for b in rng.permutation(len(batches)):
            at, data = batches[b]
            ahead: list = []
            behind: list = []
            hf, hb = _read(model.forward, data, ahead), _read(model.backward, data[:, ::-1], behind)
            p = _softmax(hf @ model.forward.out + hb[::-1] @ model.backward.out + model.bias)
            p[:, np.arange(len(at)), label[at]] -= 1
            p *= (weight[at] / (weight[at].sum() * data.shape[1]))[None, :, None]
            grads = _back(model.forward, data, ahead, hf, p) + _back(model.backward, data[:, ::-1], behind, hb, p[::-1])
            grads.append(p.sum(axis=(0, 1)))
            step += 1
            now = rate * 0.3**epoch
            for value, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                value -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return model


def position_sums(model: LanguageModel, words: list[str]) -> np.ndarray:
    """For each word, the sum over its bytes of the language distribution (columns) there."""
    pieces, owner = [], []
    for i, word in enumerate(words):
        data = word.encode()
        for at in range(0, len(data), MAX_STEPS):
            pieces.append(data[at : at + MAX_STEPS])
            owner.append(i)
    owner = np.array(owner, np.int64)
    sums = np.zeros((len(words), len(model.languages)), np.float32)
    if not model.languages:
        return sums
    for at, data in _by_length(pieces):
        for i in range(0, len(at), 8192):
            np.add.at(sums, owner[at[i : i + 8192]], _softmax(_logits(model, data[i : i + 8192])).sum(axis=0))
    return sums


class WordVotes:
    """Position sums of distinct words, found once each."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.numbers, self.sums = Numbering(), np.zeros((0, len(self.model.languages)), np.float32)

    def pooled(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the sum of the language distributions at all bytes of its words; zeros without a letter."""
        if len(self.numbers) > KEPT_WORDS:
            self.clear()
        found: list[int] = []
        ends = []
        for text in texts:
            if text and any(map(str.isalpha, text)):
                found += map(self.numbers.__getitem__, _WORD.findall(text.lower()))
            ends.append(len(found))
        self.sums = np.concatenate([self.sums, position_sums(self.model, self.numbers.names[len(self.sums) :])])
        votes = self.sums[np.array(found, np.int64)]
        return np.array([votes[a:b].sum(axis=0, dtype=np.float64) for a, b in zip([0, *ends], ends)])


def training_words(labelled: DataFrame, documents_per_language: int, words_per_language: int, seed: int = 7) -> list:
    """(lang, word, count): the most frequent words of a bounded sample of labelled documents of every language."""
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = rows.groupBy("lang").agg((F.lit(float(documents_per_language)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.join(F.broadcast(share), "lang").filter(draw < F.col("share"))
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    counts = words.groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), F.xxhash64("word"), "word"))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= words_per_language).orderBy("lang", "rank").collect()


def fit(labelled: DataFrame, documents_per_language: int = 500, words_per_language: int = 8000) -> LanguageModel:
    """Train on at most about ``documents_per_language`` documents (doc_id, text, lang) of each language.

    Rows without text or language are left out. With one language the model
    always gives it; with none it gives ``und``.
    """
    rows = training_words(labelled, documents_per_language, words_per_language)
    return train([r["word"] for r in rows], [r["lang"] for r in rows], [float(np.log1p(r["count"])) for r in rows])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over all positions of the text.

    A NULL text and one without a letter get ``und`` with score 0. Every other
    column is returned as it is; columns of those two names are replaced.
    """
    kept = docs.drop("lang_pred", "score")

    # A Python worker keeps the broadcast object, and with it the words it has met, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(WordVotes(model))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = shared.value
        for batch in slices(batches):
            pooled = votes.pooled(batch.column("text").to_pylist())
            total = pooled.sum(axis=1)
            known = total > 0
            pred, score = np.full(len(total), UNDETERMINED, object), np.zeros(len(total))
            if known.any():
                pred[known] = np.array(votes.model.languages, object)[pooled[known].argmax(axis=1)]
                score[known] = np.minimum(pooled[known].max(axis=1) / total[known], 1)
            columns = [*batch.columns, pa.array(pred, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType([*kept.schema.fields, *added])
    return kept.mapInArrow(label, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out quarter."""
    docs = documents(spark, data_dir).withColumn("held_out", in_fold(F.col("doc_id"), 4, 2))
    model = fit(docs.filter(~F.col("held_out")).select("doc_id", "text", "lang"))
    return predict(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score")
