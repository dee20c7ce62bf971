"""Log probabilities of texts under a model of the corpus's bytes.

Every byte of a text, and its end, is predicted by bit predictors that are
mixed (``bit_mixing``). Their contexts lie within a token, a word with the white
space behind it, so they are counted and mixed once per distinct token. Over
words reach the passages that texts repeat (``passages``): where one foretells
the next token, that token gets the share of probability that such passages
earned in training texts, so the order of words and copies count. Beside the score stands the
simpler base score, which takes words one by one and counts each once more than
it occurs.

Tokens, contexts and passages are counted over all training texts by Spark, so
what the model knows grows with the corpus. A slice of documents exchanges its
distinct tokens and passages only, not a row per byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm import bit_mixing, passages
from cirrus.llm.bit_mixing import END, ODDS, Mixer
from cirrus.llm.texts import Numbering, documents, in_fold, pack, pack_sorted, slices, unpack, unpack_sorted, write_blocks
from cirrus.session import run_folder

SLICE_SCHEMA = "slice long, held_out boolean, doc_ids array<long>, tokens array<binary>, trained array<long>, size long, text binary"
# A slice's distinct passages in one part, and later what others say about them.
PASSAGES_SCHEMA = "part int, slice long, keys binary, counts binary, lengths binary, size long, passages binary"
VOTES_SCHEMA = "part int, slice long, votes binary"
TOKENS_SCHEMA = "block long, tokens array<binary>, trained array<long>"
KEYS_SCHEMA = "part int, block long, sizes array<int>, keys binary, counts binary"
STATES_SCHEMA = "part int, block long, sizes array<int>, states binary"
VOCABULARY_SCHEMA = "token binary, word binary, trained long, log_p double"
# How often tokens came that passages foretold, and how often others, by how much spoke for the passage.
LESSON_SCHEMA = "kind int, came long, missed long"
RESULT_SCHEMA = "doc_id long, held_out boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double"
# Bytes of text in a slice, of distinct tokens in a block or part, and of passages in a part.
SLICE_TEXT, BLOCK_TEXT, PART_TEXT = 8 << 20, 1 << 20, 24 << 20
_TOKEN = re.compile(rb"[^\x20\x09-\x0D\xff]*[\x20\x09-\x0D\xff]")


def _rows(schema: str, *columns: list) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    kinds |= {f"array<{name}>": pa.list_(kind) for name, kind in kinds.items()}
    fields = [f.split() for f in schema.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def _numbered(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The number of each token of ``text``, and the distinct tokens in order."""
    numbers, found = Numbering(), _TOKEN.findall(text)
    return np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)), numbers.names


def _text_of(numbers: np.ndarray, tokens: list[bytes]) -> np.ndarray:
    """For each token occurrence the number of its text; an END closes a text."""
    ends = np.fromiter((t.endswith(END) for t in tokens), bool, len(tokens))[numbers]
    return np.cumsum(ends) - ends


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of documents (doc_id, text as bytes, held_out) as rows of ``SLICE_SCHEMA``, held-out ones apart."""
    first = TaskContext.get().partitionId() << 32
    kinds = (batch.filter(pc.equal(batch.column("held_out"), kind)) for batch in batches for kind in (False, True))
    for number, batch in enumerate(slices(kinds, size=SLICE_TEXT)):
        text = b"".join([part for t in batch.column("text").to_pylist() for part in (t, END)])
        found, tokens = _numbered(text)
        held = batch.column("held_out")[0].as_py()
        trained = np.bincount(found, minlength=len(tokens)) * (not held)
        yield _rows(SLICE_SCHEMA, [first + number], [held], [batch.column("doc_id").to_pylist()], [tokens], [trained], [len(text)], [pack(text)])


def _passages_of(text: bytes) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct passages of a slice in the order of their keys: keys, bytes, counts; each passage's place there, and its first token."""
    numbers, tokens = _numbered(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))[numbers]
    begins = np.cumsum(lengths) - lengths
    of_text = _text_of(numbers, tokens)
    at, keys = passages.cuts(hashes[numbers], of_text)
    text_ends = np.append(begins[1:][np.diff(of_text) > 0], len(text))
    starts = begins[at]
    ends = np.minimum(np.append(starts[1:], len(text)), text_ends[of_text[at]])
    distinct = Numbering()
    place = np.fromiter((distinct[k, text[a:b]] for k, a, b in zip(keys.tolist(), starts.tolist(), ends.tolist())), np.int64, len(at))
    keys = np.array([k for k, _ in distinct.names], np.uint64)
    order = np.argsort(keys, kind="stable")
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    return keys[order], [distinct.names[i][1] for i in order], np.bincount(place, minlength=len(order))[order], moved[place], at


def _edges(parts: int) -> np.ndarray:
    """Where the parts after the first begin; all keys of a context lie in one part."""
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64) & ~np.uint64(255)


def _passage_votes(cut: DataFrame, path: str) -> DataFrame:
    """For each slice and part what other texts say about the slice's passages there; kept under ``path``."""
    parts = 1 + (cut.agg(F.sum("size")).first()[0] or 0) // PART_TEXT

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys, found, counts, _, _ = _passages_of(unpack(row["text"], row["size"]))
            counts = counts.astype(np.int32) * (not row["held_out"])
            lengths = np.fromiter(map(len, found), np.int32, len(found))
            places = [0, *np.searchsorted(keys, _edges(parts)).tolist(), len(keys)]
            for part, own in enumerate(map(slice, places, places[1:])):
                if own.stop > own.start:
                    text = b"".join(found[own])
                    packed = [[pack_sorted(keys[own])], [counts[own].tobytes()], [lengths[own].tobytes()]]
                    yield _rows(PASSAGES_SCHEMA, [part], [row["slice"]], *packed, [len(text)], [pack(text)])

    def answer(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        counts, lengths = ([np.frombuffer(row[name], np.int32) for row in rows] for name in ("counts", "lengths"))
        keys = [unpack_sorted(row["keys"], len(own)) for row, own in zip(rows, counts)]
        found = []
        for row, own in zip(rows, lengths):
            text, ends = unpack(row["passages"], row["size"]), np.cumsum(own)
            found += [text[a:b] for a, b in zip((ends - own).tolist(), ends.tolist())]
        votes = np.split(passages.vote(np.concatenate(keys), found, np.concatenate(counts)), np.cumsum(list(map(len, keys)))[:-1])
        return pa.Table.from_batches([_rows(VOTES_SCHEMA, [r["part"] for r in rows], [r["slice"] for r in rows], [v.tobytes() for v in votes])])

    asked = cut.select("slice", "held_out", "size", "text").mapInArrow(ask, PASSAGES_SCHEMA)
    write_blocks(asked.groupBy("part").applyInArrow(answer, VOTES_SCHEMA), path)
    return cut.sparkSession.read.schema(VOTES_SCHEMA).parquet(path)


def _token_states(blocks: DataFrame, path: str) -> DataFrame:
    """For each block of tokens and part, the states of the block's distinct keys that fall in the part; kept under ``path``."""
    size = blocks.agg(F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda n, t: n + F.length(t)))).first()[0] or 0
    parts = 1 + size // BLOCK_TEXT

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            times = np.repeat(np.array(row["trained"], np.int64), list(map(len, row["tokens"])))
            found = [bit_mixing.tally(keys, times)[:2] for keys in bit_mixing.keys_of(row["tokens"])]
            places = [[0, *np.searchsorted(keys, _edges(parts)), len(keys)] for keys, _ in found]
            for part in range(parts):
                own = [slice(p[part], p[part + 1]) for p in places]
                keys, counts = (np.concatenate([f[i][o] for f, o in zip(found, own)]) for i in (0, 1))
                # Each predictor's keys ascend; where the next one's begin, the difference wraps around.
                yield _rows(KEYS_SCHEMA, [part], [row["block"]], [[o.stop - o.start for o in own]], [pack_sorted(keys)], [pack(counts.tobytes())])

    def answer(asked: pa.Table) -> pa.Table:
        sizes = [sum(sizes) for sizes in asked.column("sizes").to_pylist()]
        keys = np.concatenate([unpack_sorted(k.as_py(), n) for k, n in zip(asked.column("keys"), sizes)])
        counts = np.concatenate([np.frombuffer(unpack(c.as_py(), 8 * n), np.int64) for c, n in zip(asked.column("counts"), sizes)])
        states, ends = bit_mixing.states_of(keys, counts), np.cumsum(sizes)
        told = pa.array([pack(states[a:b].T.tobytes()) for a, b in zip([0, *ends], ends)], pa.binary())
        return asked.select(["part", "block", "sizes"]).append_column("states", told)

    write_blocks(blocks.mapInArrow(ask, KEYS_SCHEMA).groupBy("part").applyInArrow(answer, STATES_SCHEMA), path)
    return blocks.sparkSession.read.schema(STATES_SCHEMA).parquet(path)


def _states_by_bit(block: pa.Table, told: pa.Table) -> np.ndarray:
    """States (predictor, bit) of all bits of a block's tokens."""
    told = told.sort_by("part")
    sizes = np.array(told.column("sizes").to_pylist())
    totals = sizes.sum(axis=1).tolist()
    states = [np.frombuffer(unpack(s.as_py(), 16 * n), np.uint16).reshape(8, n).T for s, n in zip(told.column("states"), totals)]
    ends = np.cumsum(sizes, axis=1)
    out = []
    for number, keys in enumerate(bit_mixing.keys_of(block.column("tokens")[0].as_py())):
        own = np.concatenate([s[e[number] - n[number] : e[number]] for s, e, n in zip(states, ends, sizes)])
        out.append(own[np.unique(keys, return_inverse=True)[1]].ravel())
    return np.stack(out)


def _taught(lessons: DataFrame, mixer: Mixer) -> Mixer:
    """``mixer`` with the mean of what several tasks learned, as rows of ``numbers``."""
    mean = lessons.select(F.posexplode("numbers").alias("at", "number")).groupBy("at").agg(F.avg("number").alias("number"))
    numbers = [r["number"] for r in mean.orderBy("at").collect()]  # as many as a mixer has
    return mixer.set(numbers) if numbers else mixer


def _vocabulary(cut: DataFrame, path: str) -> DataFrame:
    """Every distinct token with its count in training texts and its log10 probability; kept under ``path``."""
    spark = cut.sparkSession
    counts = cut.select(F.explode(F.arrays_zip("tokens", "trained")).alias("t")).groupBy(F.col("t.tokens").alias("token"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "token", BLOCK_TEXT)):
            yield _rows(TOKENS_SCHEMA, [first + number], [batch.column("token").to_pylist()], [batch.column("trained").to_pylist()])

    write_blocks(counts.agg(F.sum("t.trained").alias("trained")).mapInArrow(gather, TOKENS_SCHEMA), f"{path}/blocks")
    blocks = spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/blocks")
    states = _token_states(blocks, f"{path}/states")
    both = blocks.groupBy("block").cogroup(states.groupBy("block"))
    start = [0.3] * bit_mixing.PREDICTORS

    def teach(block: pa.Table, told: pa.Table) -> pa.Table:
        states = bit_mixing.one_less(_states_by_bit(block, told))
        trained = np.array(block.column("trained")[0].as_py())
        times = np.repeat(trained, [8 * len(t) for t in block.column("tokens")[0].as_py()])
        mixer = Mixer(start)
        mixer.read(ODDS[states], bit_mixing.gates(states), times)
        return pa.Table.from_batches([_rows("numbers array<double>", [mixer.numbers()])])

    mixer = _taught(both.applyInArrow(teach, "numbers array<double>"), Mixer(start))

    def judge(block: pa.Table, told: pa.Table) -> pa.Table:
        states = _states_by_bit(block, told)
        tokens = block.column("tokens")[0].as_py()
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        by_bit = bit_mixing.log10_p(mixer.odds(ODDS[states], bit_mixing.gates(states)))
        log_p = np.add.reduceat(by_bit, 8 * (np.cumsum(lengths) - lengths))
        words = [t[:-1].lower() for t in tokens]  # bytes: lowers A-Z
        return pa.Table.from_batches([_rows(VOCABULARY_SCHEMA, tokens, words, block.column("trained")[0].as_py(), log_p)])

    both.applyInArrow(judge, VOCABULARY_SCHEMA).write.parquet(f"{path}/tokens")
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/tokens")


def _foretold(text: bytes, numbers: np.ndarray, tokens: list[bytes], votes: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``passages.foretold`` tells of a slice's tokens, from the votes of all parts."""
    _, found, _, place, first = _passages_of(text)
    told = np.frombuffer(b"".join(votes.sort_by("part").column("votes").to_pylist()), np.int32).reshape(-1, 4)
    n = np.fromiter((len(_TOKEN.findall(p)) for p in found), np.int64, len(found))
    begins = np.append(0, np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens))[numbers]))
    return passages.foretold(told[place], first, n[place], begins)


def score_texts(docs: DataFrame, path: str) -> DataFrame:
    """Scores of every whole text of ``docs`` (doc_id, text, held_out), learned from the rows that are not held out.

    A NULL text counts as empty and a NULL ``held_out`` as false. Returns
    ``n_bytes``; ``n_tokens``, words and the end; ``n_known``, those that training
    texts have; ``base_score`` and ``score``, log10 probabilities; and
    ``train_tokens``. A training text's own passages do not foretell it. Counts are kept under ``path``.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
    )
    write_blocks(rows.mapInArrow(_cut, SLICE_SCHEMA), f"{path}/slices")
    cut = spark.read.schema(SLICE_SCHEMA).parquet(f"{path}/slices")
    vocabulary = _vocabulary(cut, f"{path}/vocabulary")
    votes = _passage_votes(cut, f"{path}/votes")

    word_counts = vocabulary.groupBy("word").agg(F.sum("trained").alias("word_trained"))
    words, distinct = word_counts.filter("word <> X'' AND word_trained > 0").agg(F.coalesce(F.sum("word_trained"), F.lit(0)), F.count("*")).first()
    ends = cut.filter(~F.col("held_out")).agg(F.coalesce(F.sum(F.size("doc_ids")), F.lit(0))).first()[0]
    total = words + ends
    least = total + distinct + (ends > 0) + 1

    asked = cut.select("slice", "held_out", F.posexplode("tokens").alias("number", "token"))
    known = asked.join(vocabulary.join(word_counts, "word"), "token").select("slice", "number", "word_trained", "log_p")
    told = known.unionByName(votes, allowMissingColumns=True)
    texts = spark.read.schema(SLICE_SCHEMA).parquet(f"{path}/slices").drop("tokens", "trained")

    def teach(cut: pa.Table, votes: pa.Table) -> pa.Table:
        if not len(cut):  # a held-out slice
            return pa.Table.from_batches([_rows(LESSON_SCHEMA, [], [], [])])
        text = unpack(cut.column("text")[0].as_py(), cut.column("size")[0].as_py())
        _, came, kind = _foretold(text, *_numbered(text), votes)
        counts = [np.bincount(kind[which], minlength=passages.KINDS) for which in (came, ~came)]
        return pa.Table.from_batches([_rows(LESSON_SCHEMA, range(passages.KINDS), *counts)])

    lessons = texts.filter("NOT held_out").groupBy("slice").cogroup(votes.groupBy("slice"))
    trust = np.full(passages.KINDS, 0.5)
    for r in lessons.applyInArrow(teach, LESSON_SCHEMA).groupBy("kind").agg(F.sum("came").alias("came"), F.sum("missed").alias("missed")).collect():
        trust[r["kind"]] = (r["came"] + 0.5) / (r["came"] + r["missed"] + 1)

    def judge(cut: pa.Table, told: pa.Table) -> pa.Table:
        row = cut.to_pylist()[0]
        text = unpack(row["text"], row["size"])
        numbers, tokens = _numbered(text)
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        known = told.filter(pc.is_valid(told.column("number"))).sort_by("number")
        word_trained, log_p = known.column("word_trained").to_numpy(), known.column("log_p").to_numpy()[numbers]
        token, came, kind = _foretold(text, numbers, tokens, told.filter(pc.is_valid(told.column("part"))))
        log_p[token] = np.log10(trust[kind] * came + (1 - trust[kind]) * 10 ** np.maximum(log_p[token], -300))
        is_word = lengths > 1
        is_end = np.fromiter((t.endswith(END) for t in tokens), bool, len(tokens))
        base = is_word * np.log10((word_trained + 1) / least) + is_end * np.log10((ends + 1) / least)
        n_known = is_word * (word_trained > 0) + is_end * int(ends > 0)
        starts = np.append(0, np.flatnonzero(is_end[numbers])[:-1] + 1)
        sums = [np.add.reduceat(v, starts) for v in (lengths[numbers], (is_word + is_end.astype(int))[numbers], n_known[numbers], base[numbers], log_p)]
        sums[0] -= 1  # the end is no byte of the text
        return pa.Table.from_batches([_rows(RESULT_SCHEMA, row["doc_ids"], [row["held_out"]] * len(starts), *sums)])

    scored = texts.groupBy("slice").cogroup(told.groupBy("slice")).applyInArrow(judge, RESULT_SCHEMA)
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from those outside the held-out seventh."""
    docs = documents(spark, data_dir).select("doc_id", "text", in_fold(F.col("doc_id"), 7, 2).alias("held_out"))
    scored = score_texts(docs, run_folder(spark, "text_scores"))
    bits = -F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", bits.alias("bits_per_byte")
    )
