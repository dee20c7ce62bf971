"""Aligned tokens against a direct alignment of whole texts, on made-up texts with odd signs and white space."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cirrus.llm import alignment
from cirrus.llm.chunks import tokenizer_path
from cirrus.llm.perfect_hash import PerfectHash
from cirrus.llm.token_counts import byte_letters

TEXTS = [None, "", " ", "  ", "\n\t ", "a", " a", "a ", "A b", "a  b\n c ", "a\n \nb  ", "x\x1fy\x85z \x1f q", "日本語 テキスト", "!!! ??? 12",
         "<|endoftext|> a <|endoftext|>", "<0x41> <s> </s>", "the cat sat on the mat", "the cat sat on the mat", "unbelievable mats, mats", "word " * 3000,
         "é" * 300, "▁ sign", "\x00 zero", "naïve façade", " hard  space", "a\r\n b", "x" * 5000, "ａ　ｂ  c"]


def _direct(texts):
    """The measures worked out text by text from the libraries' tokens."""
    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    value = {letter: n for n, letter in enumerate(byte_letters())}
    linked, groups, known = [], [], []
    for text in texts:
        text = text or ""
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(value[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            ids_a = ids_b = []
        ends_a, ends_b = np.cumsum(list(map(len, bytes_a))), np.cumsum(list(map(len, bytes_b)))
        parts = []
        i = j = 0
        for cut in sorted(set(ends_a.tolist()) & set(ends_b.tolist())) if ids_a else []:
            k, m = int(np.searchsorted(ends_a, cut)) + 1, int(np.searchsorted(ends_b, cut)) + 1
            parts.append((ids_a[i:k], ids_b[j:m]))
            i, j = k, m
        groups.append(parts)
        linked.append(Counter((x, y) for left, right in parts for x in left for y in right))
        known.append((len(ids_a), len(ids_b)))
    held = Counter(pair for links in linked for pair in links)
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    for parts, links, (n_a, n_b) in zip(groups, linked, known):
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in parts)
        yield (n_a, n_b, len(parts), links.total(), sum(n for p, n in links.items() if held[p] == best[p[0]]),
               sum(n * held[p] for p, n in links.items()), hashlib.sha256(written.encode()).hexdigest() if n_a else "")


@pytest.mark.parametrize("shard_pairs", [1 << 22, 60])
def test_alignment_equals_a_direct_one(spark, tmp_path, monkeypatch, shard_pairs):
    monkeypatch.setattr(alignment, "SHARD_PAIRS", shard_pairs)  # the smaller number needs several hash functions
    rows = [(i, t, "kept", "replaced") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, note string, n_links string").repartition(5)
    found = alignment.align(docs, str(tmp_path / "run"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(TEXTS)
    for i, want in enumerate(_direct(TEXTS)):
        row = got[i]
        assert tuple(row[c] for c in (*alignment.MEASURES, "groups_sha256")) == want, repr(TEXTS[i])
        assert row["note"] == "kept" and row["text"] == TEXTS[i]


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    assert alignment.align(docs, str(tmp_path / "run"), *paths).collect() == []


def test_perfect_hash_numbers_its_keys_and_no_others():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 48, 20_000))
    index = PerfectHash(keys[::2])
    assert sorted(index.find(keys[::2]).tolist()) == list(range(len(keys[::2])))
    assert (index.keys[index.find(keys[::2])] == keys[::2]).all()
    assert (index.find(keys[1::2]) == -1).all()
    assert PerfectHash(keys[:0]).find(keys[:3]).tolist() == [-1] * 3
