"""Token alignment against both tokenizer libraries on whole texts, link by link."""

from __future__ import annotations

import os
import random
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from centrum.llm import token_alignment
from centrum.llm.bpe import byte_letters


def plain_alignment(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text, from sets of token ends."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_BPE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES))
    byte_of = {c: i for i, c in enumerate(byte_letters())}
    piece = lambda i: bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    all_groups = []
    for text in texts:
        own, other, groups = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or ""), []
        pieces = [[bytes(byte_of[c] for c in a.id_to_token(i)) for i in own], [*map(piece, other)]]
        if text and all(b"".join(p) == (" " + text).encode() for p in pieces):
            ends_a, ends_b = (np.cumsum([*map(len, p)]).tolist() for p in pieces)
            i = j = 0
            for end in sorted(set(ends_a) & set(ends_b)):
                k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
                groups.append((own[i:k], other[j:m]))
                i, j = k, m
        all_groups.append(groups)
    links = [Counter(p for x, y in groups for p in ((i, j) for i in x for j in y)) for groups in all_groups]
    docs = Counter(p for own in links for p in own)
    top = {}
    for (i, _), n in docs.items():
        top[i] = max(top.get(i, 0), n)
    out = []
    for groups, own in zip(all_groups, links, strict=True):
        best = sum(n for p, n in own.items() if docs[p] == top[p[0]])
        listed = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        sizes = (sum(len(g[k]) for g in groups) for k in (0, 1))
        out.append((*sizes, len(groups), sum(own.values()), best, sum(n * docs[p] for p, n in own.items()), listed))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    bits = ["the", "alignment", "Token", "misaligned", "1234567", "é", "naïve", "日本語", "🙂", "▁", "\xa0", "\n", "\t", "\r\n", "  ", "   ", "...", "====", "'s", "it's"]
    bits += ["<s>", "</s>", "<0x41>", "<|endoftext|>", "\x00", "\x1c", "ﬁ", "é", "aaaa", "-", "_", "/", ","]
    out = ["".join(rng.choice(bits) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(40))) for _ in range(400)]
    return [*out, None, "", " ", "  ", "\n", "▁", "a" * 5000, " " * 3001 + "x", "=" * 4099, "a long text " * 3000, "ends in a space ", *out[:20]]


@pytest.mark.parametrize("most_pairs", [token_alignment.MOST_PAIRS, 10])
def test_alignment_is_that_of_the_libraries(spark, texts, most_pairs, monkeypatch):
    monkeypatch.setattr(token_alignment, "RUN", 1 << 12)  # many runs
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, pair string")
    found = token_alignment.with_link_counts(token_alignment.align_tokens(docs.repartition(4)), most_pairs)
    found = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    want = plain_alignment(texts)
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:] == want[r.doc_id], texts[r.doc_id]


def test_a_run_is_gone_before_the_next_begins(texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "RUN", 1 << 12)
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, token_alignment.BYTE_BPE), encoding="utf-8") as a, open(os.path.join(folder, token_alignment.PIECES), "rb") as b:
        aligner = token_alignment.aligner_of(a.read(), b.read())
    align, earlier, left = aligner.align, [], []

    def watched(stretches):
        left.append(sum(ref() is not None for ref in earlier))
        found = align(stretches)
        earlier.append(weakref.ref(found.pairs))
        return found

    monkeypatch.setattr(aligner, "align", watched)
    for _ in token_alignment.aligned_runs(pa.array(texts), aligner):
        pass
    assert len(left) > 5 and not any(left)


def test_shared_ends_are_those_of_both_sets():
    rng = np.random.default_rng(2)
    for work in (1, 3, 64):
        for _ in range(100):
            a, b = (np.flatnonzero(rng.random(rng.integers(0, 300)) < rng.random()) for _ in range(2))
            i, j = token_alignment.shared_ends(a, b, work)
            both = np.intersect1d(a, b)
            assert np.array_equal(a[i], both) and np.array_equal(b[j], both)


def test_odd_tables(spark):
    rows = [(None, "some text"), (1, "some text"), (1, "some text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for most_pairs in (100, 0):
        found = token_alignment.with_link_counts(token_alignment.align_tokens(docs), most_pairs)
        assert sorted((r.doc_id or 0, r.n_a, r.n_best, r.count_sum) for r in found.collect()) == [(i, 2, 2, 6) for i in (0, 1, 1)]
        assert token_alignment.with_link_counts(token_alignment.align_tokens(docs.limit(0)), most_pairs).count() == 0
