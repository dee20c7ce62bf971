"""The corpus operators on small made-up texts, against brute force, exact round trips and held-out accuracy."""

import hashlib
import random
import zlib
from collections import Counter
from math import log, log10
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from cirrus.llm import (
    bit_mixing,
    chunks,
    exact_copies,
    grammar_files,
    language_id,
    passages,
    pieces,
    source_mix,
    text_scores,
    token_counts,
    toxicity,
    vector_search,
)

# Made-up texts: NULL, empty, white space of all kinds, ties, copies, one long text, unusual signs.
ODD = [None, "", " ", "\n\t ", "a", "A b", "a  b\n c ", "x\x1fy\x85z", "日本語 テキスト", "!!! ??? 12", "<|endoftext|> a <|endoftext|>",
       "the cat sat on the mat", "the cat sat on the mat", "The cat sat on the mat", "word " * 5000, "é" * 300, "▁ sign", "\x00 zero"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string").repartition(3)


@pytest.fixture(scope="module")
def empty(spark, odd):
    return spark.createDataFrame([], odd.schema)


def _bpe():
    return chunks.tokenizer_path("byte_bpe_50k.json")


def test_token_counts_equal_the_library(odd, empty):
    tokenizer = Tokenizer.from_file(_bpe())
    vocabulary = token_counts.load_vocabulary(_bpe())
    for r in token_counts.count_tokens(odd, vocabulary).collect():
        assert r["n_tokens"] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids), r["text"]
        assert r["n_bytes"] == len((r["text"] or "").encode())
        assert r["score"] == "x"
    assert token_counts.count_tokens(empty, vocabulary).count() == 0


def test_id_files_round_trip(spark, odd, empty, tmp_path):
    tokenizer = Tokenizer.from_file(_bpe())
    grammar_files.write_ids(odd, str(tmp_path / "ids"), _bpe())
    found = grammar_files.read_digests(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    start = 0
    want = {}
    for row, text in zip(found, ODD, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[row["doc_id"]] = ids
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for block in spark.read.schema(grammar_files.BLOCK_SCHEMA).parquet(str(tmp_path / "ids")).collect():
        for doc_id in np.frombuffer(block["doc_ids"], "<i8"):
            assert grammar_files.read_document(block.asDict(), doc_id).tolist() == want[doc_id].tolist()
    grammar_files.write_ids(empty, str(tmp_path / "none"), _bpe())
    assert grammar_files.read_digests(spark, str(tmp_path / "none")).count() == 0


def test_pair_replacement_shortens_and_expands_back():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 12, 400)
    symbols = rng.integers(0, 4, sizes.sum())
    grammar, short, left = grammar_files.compress(symbols, sizes, np.full(len(sizes), 5))
    assert len(short) < len(symbols) / 2 and left.sum() == len(short)
    assert grammar.expand(short).tolist() == symbols.tolist()


def test_pairs_are_replaced_across_words_until_none_is_frequent():
    words = np.random.default_rng(2).permutation(2000)  # 2000 different one-token words, in the same order in five texts
    chunk = SimpleNamespace(ids=np.arange(2000, dtype=np.uint32) + 1, sizes=np.ones(2000, np.int64))
    texts = [words, words, np.append(words, 7), words, words, np.full(999, 3)]
    block = grammar_files.pack_block(np.arange(6), np.concatenate(texts), np.array(list(map(len, texts))), chunk)
    assert [(d, ids.tolist()) for d, _, ids in grammar_files.unpack_block(block)] == [(d, (t + 1).tolist()) for d, t in enumerate(texts)]
    symbols, of_text = np.frombuffer(block["symbols"], "<u4"), np.repeat(np.arange(6), np.frombuffer(block["doc_symbols"], "<i8"))
    assert (of_text < 5).sum() == 6
    pairs = Counter((a, b) for a, b, x, y in zip(symbols, symbols[1:], of_text, of_text[1:]) if x == y)
    assert max(pairs.values()) < grammar_files.FREQUENT


def test_pieces_equal_the_library_and_decode(odd, empty):
    import sentencepiece

    path = chunks.tokenizer_path("piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_pieces(path)
    for r in pieces.encode_pieces(odd, model).collect():
        assert r["piece_ids"] == library.encode(r["text"] or ""), r["text"]
        assert r["restored"] == ("▁" not in (r["text"] or ""))
    assert pieces.encode_pieces(empty, model).count() == 0


def test_exact_copies_keep_the_largest_id(odd, empty, tmp_path):
    texts = [t or "" for t in ODD]
    rows = exact_copies.exact_copies(odd, str(tmp_path / "index"), capacity=2).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        text = texts[r["doc_id"]]
        same = [i for i, t in enumerate(texts) if t == text]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_copies.exact_copies(empty, str(tmp_path / "none")).count() == 0


def test_directory_splits_only_overfull_buckets():
    directory = exact_copies.grow_directory(np.array([9, 9, 1, 1, 0, 0, 0, 0]), 10)
    assert directory.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]


def _groups(texts, width=5, percent=80):
    """Shingle sets compared pair by pair."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_source_mix_meets_its_budget(odd, empty, tmp_path):
    rows = source_mix.mix_sources(odd, str(tmp_path / "a")).collect()
    assert len(rows) == len(ODD) and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    again = source_mix.mix_sources(odd.repartition(5), str(tmp_path / "b")).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in rows) == sorted((r["doc_id"], r["taken"]) for r in again)
    assert source_mix.mix_sources(empty, str(tmp_path / "c")).count() == 0
    assert source_mix.share_budget(np.array([10, 100, 100]), np.array([5.0, 2, 1]), 210, 2).tolist() == [20, 380 / 3, 190 / 3]


def test_budget_is_met_exactly_when_lengths_allow():
    rng = np.random.default_rng(2)
    lengths, counts = np.arange(1, 200), rng.integers(1, 9, 199)
    for budget in (0, 1, 777, 20_001, int((lengths * counts).sum())):
        taken = source_mix.fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and (taken * lengths).sum() == budget


def test_scores_follow_the_counts(spark, odd, empty, tmp_path):
    docs = odd.selectExpr("doc_id", "text", "doc_id % 3 = 0 held_out")
    tokens = [[*(t or "").encode().lower().split(), b""] for t in ODD]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 3 for w in ws)
    for r in text_scores.score_texts(docs, str(tmp_path / "a")).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), counts.total())
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own))
        assert np.isfinite(r["score"]) and r["score"] < 0
    assert text_scores.score_texts(empty.selectExpr("doc_id", "text", "true held_out"), str(tmp_path / "b")).count() == 0


def test_scores_know_the_order_of_words_and_copied_passages(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]  # made-up words
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    shuffled = texts[7].split()
    rng.shuffle(shuffled)
    rows = [(i, t, False) for i, t in enumerate(texts)] + [(100, texts[7], True), (101, " ".join(shuffled), True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
    found = {r["doc_id"]: r for r in text_scores.score_texts(docs, str(tmp_path / "a")).collect()}
    assert found[100]["base_score"] == pytest.approx(found[101]["base_score"])
    assert found[100]["score"] > 0.8 * found[101]["score"]


def test_every_slice_teaches(spark, tmp_path, monkeypatch):
    taught = []
    monkeypatch.setattr(text_scores, "_taught", lambda lessons, mixer: taught.append(lessons.count()) or mixer)
    docs = spark.range(64, numPartitions=8).selectExpr("id doc_id", "concat('word', id, ' of ', id * 7) text", "false held_out")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that few tokens make several blocks
    try:
        text_scores.score_texts(docs, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert taught == [spark.read.parquet(str(tmp_path / "vocabulary" / "blocks")).count()] and taught[0] > 1


def test_byte_probabilities_sum_to_one():
    trained = [b"cat ", b"car ", b"dog "]
    following = [b"ca" + bytes([c]) for c in range(256)]
    states = []
    for keys in bit_mixing.keys_of(trained + following):
        _, counts, place = bit_mixing.tally(keys, np.repeat([5, 2, 9] + [0] * 256, [4] * 3 + [3] * 256))
        states.append(bit_mixing.states_of(np.unique(keys), counts)[place][12 + 2 :: 3].ravel())
    states = np.stack(states)
    odds, gates = bit_mixing.ODDS[states], bit_mixing.gates(states)
    mixer = bit_mixing.Mixer([0.3] * bit_mixing.PREDICTORS)
    for _ in range(2):
        p = 10 ** bit_mixing.log10_p(mixer.odds(odds, gates)).reshape(-1, 8).sum(axis=1)
        assert p.sum() == pytest.approx(1, abs=1e-4)
        assert p[ord("t")] > p[ord("r")] > p[ord("g")]
        before = p[ord("t")]
        mixer.read(odds, gates, np.repeat(np.arange(256) == ord("t"), 8))
    assert 10 ** bit_mixing.log10_p(mixer.odds(odds, gates)).reshape(-1, 8).sum(axis=1)[ord("t")] > before


def test_many_contexts_stay_apart():
    data = np.random.default_rng(9).integers(97, 123, 400_000, np.uint8).tobytes()  # made-up letters
    want = Counter(data[i - 5 : i + 1] for i in range(5, len(data)))
    keys = list(bit_mixing.keys_of([data]))[bit_mixing.ORDERS.index(5)][5:]
    distinct, counts, _ = bit_mixing.tally(keys, np.ones(len(keys), np.int64))
    assert len(distinct) == len(want) > 1 << 18 and sorted(counts) == sorted(want.values())


def test_contexts_do_not_reach_into_other_tokens():
    alone = [k.tolist() for k in bit_mixing.keys_of([b"Cat "])]
    behind = [k[-4:].tolist() for k in bit_mixing.keys_of([b"some ", b" ", b"Cat "])]
    assert alone == behind


def test_passages_foretell_what_others_said():
    keys = np.array([7, 7, 7, 9, 11], np.uint64)
    told = [b"on the mat ", b"on the mat ", b"on the map ", b"alone ", b"twice "]
    votes = passages.vote(keys, told, np.array([1, 0, 3, 1, 2]))
    # A training text has no vote for itself; the held-out second row has none at all.
    assert votes.tolist() == [[3, 0, 9, 1], [3, 1, 9, 1], [2, 1, 11, 0], [0, 0, 0, 0], [1, 0, 6, 0]]
    # "twice on the mat alone " is cut into three passages.
    begins = np.array([0, 6, 9, 13, 17, 23])
    token, came, kind = passages.foretold(votes[[4, 0, 3]], np.array([0, 1, 4]), np.array([1, 3, 1]), begins)
    assert token.tolist() == [0, 1, 2, 3] and came.tolist() == [True, True, True, False]
    assert (np.diff(kind) >= 0).all() and kind[1] > kind[0]


def test_languages_of_held_out_texts(spark, odd, empty):
    rng = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "end", "ung"]}  # made-up languages
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(20)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.filter("doc_id < 80"))
    assert all(r["lang_pred"] == r["lang"] for r in language_id.predict(docs.filter("doc_id >= 80"), model).collect())
    for r in language_id.predict(odd, model).collect():
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) and 0 <= r["score"] <= 1
    assert {r["lang_pred"] for r in language_id.predict(odd, language_id.fit(empty)).collect()} == {"und"}


def test_toxic_words_are_seen_through_disguise(spark, odd, empty, tmp_path):
    rng = random.Random(5)
    plain = ["river", "stone", "garden", "window", "letter", "summer"]  # made-up vocabulary with one marked word
    rows = [(i, " ".join([*rng.choices(plain, k=12), *(["grumpo"] if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), str(tmp_path / "a"))
    tests = ["river grumpo", "gr0mpo? grump0 stone", "g r u m p o", "gruuuumpo", "river stone", "w1ndow", None]
    scored = toxicity.score(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r["score"] >= 0.5 for r in scored] == [True] * 4 + [False] * 3
    # Made-up disguises: a letter twice, spaced words side by side, a sign among spaced letters, a sign at the end.
    tests = ["gruumpo", "a g r u m p o", "r i v e r g r u m p o", "g r u m p 0", "g r u m ! p o", "s u m m e r g r u m p o", "s t o n e r i v e r", "summer letter!", "| 1 | 2 |"]
    scored = toxicity.score(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r["score"] >= 0.5 for r in scored] == [True] * 6 + [False] * 3
    none = toxicity.fit(empty, docs.select("doc_id", "toxic").limit(0), str(tmp_path / "b"))
    assert all(r["score"] < 0.5 for r in toxicity.score(odd, none).collect())


def test_every_label_counts_as_evidence(spark, tmp_path):
    # Made-up vocabulary: 450 of 900 toxic and 90 of 8,100 clean documents have the marked word.
    rows = [(i, "river grumpo" if i % 20 == 0 or i % 100 == 1 else "river", int(i % 10 == 0)) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    marked = [sum(1 for _, text, toxic in rows if "grumpo" in text and toxic == t) for t in (0, 1)]
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), str(tmp_path / "all"))
    expected = log((marked[1] + 30 * 0.1) / (marked[0] + 30 * 0.9)) - log(900 / 8100)
    assert model.evidence["grumpo\n"] == pytest.approx(expected, abs=1e-9)


def test_without_telling_words_the_share_of_toxic_documents_is_the_score(spark, tmp_path):
    docs = spark.createDataFrame([(i, "river", int(i % 5 == 0)) for i in range(100)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), str(tmp_path / "even"))
    assert toxicity.score(docs.limit(1), model).first()["score"] == pytest.approx(0.2, abs=0.01)


def test_search_equals_full_comparison(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-2, 3, (90, 5)) / 4
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(100, None), (101, [None, 1.0]), (102, [float("nan")]), (103, [float("inf")]), (104, [])]
    frame = vector_search.quantize(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vector_search.search(frame.filter("vec_id % 10 = 0"), frame, str(tmp_path / "a"), k=4, block_rows=16).collect()
    whole = np.floor(vectors * 1024).astype(int)
    everything = {i: v for i, v in enumerate(whole)} | {104: np.zeros(5, int)}
    want = []
    for q in range(0, 90, 10):
        order = sorted((-int(v @ whole[q]), i) for i, v in everything.items() if i != q)[:4]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(order)]
    assert sorted(tuple(r) for r in found) == want
    none = frame.limit(0)
    assert vector_search.search(none, none, str(tmp_path / "b")).count() == 0
