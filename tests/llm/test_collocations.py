"""Collocations against a plain count of all runs of words, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrum.llm import collocations


def plain_ranking(rows, threshold, covered_percent, top):
    """Count everything and follow the definition, in whole numbers."""
    counts, words = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", folded):
            w = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(w)
            own.update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        n, found = words[lang], []
        phrases = {p for p, a in f.items() if len(p) > 1 and a >= threshold}
        parts = {}
        for p in phrases:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    parts[p[i : i + k]] = max(parts.get(p[i : i + k], 0), f[p])
        for p in phrases:
            a = f[p]
            if 100 * parts.get(p, -1) >= covered_percent * a:
                continue
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["a", "A", "the", "é", "É", "x-y", "\x1c", "\xa0", "new", "york", "city", *(f"w{i}" for i in range(30))]
    weights = [9, 9, 20, 3, 3, 3, 3, 3, 5, 5, 5, *[1] * 30]
    glue = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "; "]
    out = []
    for i in range(400):
        words = rng.choices(vocabulary, weights, k=rng.randrange(60))
        text = "".join(w + rng.choice(glue) for w in words)
        if i % 3 == 0:
            text += "once upon a time there " * rng.randrange(4)
        out.append((text, rng.choice(["en", "en", "en", "de", None])))
    return out + [(None, "en"), ("", None), ("...", "fr"), ("the the the the " * 5000, "es"), *[("so it goes again", "en")] * 40]


@pytest.mark.parametrize(("threshold", "covered", "top"), [(5, 100, 2000), (12, 60, 15)])
def test_ranking_is_that_of_a_full_count(spark, rows, threshold, covered, top, monkeypatch):
    monkeypatch.setattr(collocations, "PART_MASS", 1 << 14)  # many partitions
    monkeypatch.setattr(collocations, "FLUSH", 1 << 10)  # many summaries
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("clash")).repartition(5)
    found = collocations.find_collocations(docs, threshold=threshold, covered_percent=covered, top=top)
    want = plain_ranking(rows, threshold, covered, top)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 40


def test_summaries_keep_every_frequent_run():
    rng = np.random.default_rng(1)
    for _ in range(200):
        runs = rng.zipf(1.3, 3000) % 500
        threshold = int(rng.integers(20, 200))
        capacity = len(runs) // threshold + 1
        total, lost = Counter(), 0
        for some in np.array_split(runs, rng.integers(1, 8)):
            keys, counts = np.unique(some, return_counts=True)
            gone = collocations.lost_counts(counts, capacity)
            assert (counts > gone).sum() <= capacity
            lost += gone
            total.update({k: c - gone for k, c in zip(keys.tolist(), counts.tolist(), strict=True) if c > gone})
        assert lost < threshold
        assert all(total[k] + lost >= threshold for k, n in Counter(runs.tolist()).items() if n >= threshold)


def test_scores_of_very_large_counts_are_exact(spark):
    words, a, first, rest = 10**16 + 7, 10**12 + 3, 10**13 + 1, 10**12 + 9
    counts = [("en", "", 0, words), ("en", "b", 1, first), ("en", "c", 1, rest), ("en", "b c", 2, a)]
    row = collocations.rank_phrases(spark.createDataFrame(counts, "lang string, phrase string, size int, n long")).first()
    assert row.score == 1000 * a * words // (first * rest) and (row.a, row.l, row.r, row.n) == (a, first, rest, words)


def test_empty_table_has_no_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
