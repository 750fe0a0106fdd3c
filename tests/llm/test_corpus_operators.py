"""Each corpus operator against a brute-force version or a round trip, on small made-up rows.

The rows hold nulls, empty texts, copies, ties and a column whose name the operators use themselves.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from centrum.llm import block_pruning, bpe, language_id, ngram_join, packing
from centrum.llm import page_wrappers, permutation_index, pseudonyms, suffix_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, of=10**6):
    return [f"w{rng.randrange(of)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [words(rng, rng.randrange(3, 300)) for _ in range(30)]
    out = {i: " ".join(b) for i, b in enumerate(base)}
    for i in range(30, 150):  # copies with up to a few changed words
        copy = list(base[i % 30])
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            copy[rng.randrange(len(copy))] = f"e{i}"
        out[i] = " ".join(copy)
    return out | {200: None, 201: "", 202: " \n", 203: "one", 204: "ONE", 205: "née 12 " * 300}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None, len(t) if t else None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit("clash")).repartition(3).cache()


def groups_of_all_pairs(texts):
    """(set size, smallest id of the group) of every text, by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_join_finds_the_groups_of_all_pairs(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.jaccard_components(docs).collect()}
    assert got == groups_of_all_pairs(texts)


def test_order_of_shingles_does_not_depend_on_partitions(docs):
    texts = docs.select("text")
    ranks = [ngram_join.frequency_ranks(texts.repartition(n)) for n in (1, 17)]
    assert (ranks[0] == ranks[1]).all() and (np.sort(ranks[0]) == np.arange(len(ranks[0]))).all()


def test_join_links_members_whose_leaders_are_apart(spark, monkeypatch):
    rng = random.Random(5)
    texts = {}
    for family in range(4):
        base = [f"w{family}x{i}" for i in range(160)]
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(160)] = f"e{rng.randrange(9999)}"
            texts[len(texts)] = " ".join(copy)
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", 1 << 12)  # several blocks for each cluster
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.jaccard_components(rows).collect()}
    assert got == groups_of_all_pairs(texts)


def test_repeated_strings_are_cut_byte_by_byte(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[p : p + 400] for b in data.values() for p in range(len(b) - 399))
    for r in suffix_dedup.cut_repeats(docs).collect():
        b, gone = data[r.doc_id], set()
        for p in range(len(b) - 399):
            if seen[b[p : p + 400]] > 1:
                gone.update(range(p, p + 400))
        assert bytes(r.kept) == bytes(c for k, c in enumerate(b) if k not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), len(gone), sum(p - 1 not in gone for p in gone))


def test_ids_and_decoded_text_are_those_of_the_tokenizer_library(docs, spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    odd = ["aaaa aaaaa!!!!", "It's <|endoftext|> a\x1cb", "ΑΣ İ ½ ²3 \x85 é", None, ""]
    rows = docs.select("doc_id", "text").unionAll(spark.createDataFrame(list(enumerate(odd, 900)), "doc_id long, text string"))
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows.collect()}
    for r in bpe.encode_texts(rows).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id] and r.n_tokens == len(want[r.doc_id])
        assert r.decoded == library.decode(want[r.doc_id], skip_special_tokens=False)


def fewest(items, size, bins=()):
    """The fewest sequences that hold all items, by trying every choice."""
    if not items:
        return len(bins)
    first, rest = items[0], items[1:]
    options = {b: i for i, b in enumerate(bins) if b >= first}
    tries = [fewest(rest, size, (*bins[:i], b - first, *bins[i + 1 :])) for b, i in options.items()]
    return min([*tries, fewest(rest, size, (*bins, size - first))])


def test_reduction_never_costs_a_sequence():
    rng = random.Random(1)
    for _ in range(300):
        size = rng.choice([10, 20, 30])
        items = sorted((rng.randint(rng.choice([1, size // 3]), size) for _ in range(rng.randint(1, 7))), reverse=True)
        counts = Counter(items)
        fixed = packing.dominant_sets(counts, size)
        rest = sorted(counts.elements(), reverse=True)
        assert sum(n for n, _ in fixed) + fewest(rest, size) == fewest(items, size)


def test_packed_pieces_fill_sequences_without_gaps(docs, texts):
    packed = packing.pack(docs, size=256).toPandas().sort_values(["sequence_id", "offset"])
    assert set(packed.doc_id) == set(texts)
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends - packed.length == packed.offset).all() and ends.max() <= 256
    assert packed.sequence_id.nunique() <= 1.02 * packed.length.sum() / 256 + 1


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"en": ["the", "and", "ing", "wh"], "de": ["der", "ung", "sch", "ei"], "fr": ["que", "eau", "les"], "es": ["ción", "que", "los"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=2)) for _ in range(40)), k) for i in range(400) for k in [list(parts)[i % 4]]]
    rows += [(900, None, "en"), (901, "12 !?", "en"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.fit_languages(docs)).collect()}
    held = [(i, k) for i, _, k in rows if i < 900 and found[i].held_out]
    assert len(held) > 40 and np.mean([found[i].lang_pred == k for i, k in held]) > 0.95
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"} and all(0 <= r.score <= 1 for r in found.values())
    assert language_id.identify(docs.limit(0), language_id.fit_languages(docs.limit(0))).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    rows = ["+1 (974) 555-3436", "+1 974-555-3436 x", "4111 1111 1111 1111", "4111111111111112", "2000-02-29", "1999-02-29", "10.0.0.1", "300.1.1.1", "a.b7@mail.example.com", None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [r.text for r in pseudonyms.replace_personal_data(docs).orderBy("doc_id").collect()]
    for i in (3, 5, 7, 9, 10):  # numbers and days that can't exist, and nothing at all
        assert got[i] == rows[i]
    shape = lambda t: "".join("9" if c.isdigit() else "a" if c.isalpha() else c for c in t)
    for i in (0, 2, 4, 8):
        assert got[i] != rows[i] and shape(got[i]) == shape(rows[i])
    twice = spark.createDataFrame([(rows[2] + "; " + rows[2],)], "text string")
    assert pseudonyms.replace_personal_data(twice).first().text == got[2] + "; " + got[2]
    days = spark.range(73049).select(pseudonyms.permuted_number(F.col("id"), "k", 17, 4297).alias("n"))
    assert tuple(days.agg(F.countDistinct("n"), F.min("n"), F.max("n")).first()) == (73049, 0, 73048)


def test_social_security_numbers_stay_valid_and_distinct(spark):
    # made-up numbers, the first and last valid ones among them
    rows = [f"{a:03}-{g:02}-{s:04}" for a in (1, 665, 667, 899) for g in (1, 50, 99) for s in (1, *range(40, 9999, 83), 9999)]
    docs = spark.createDataFrame([(r,) for r in rows], "text string")
    got = [r.text for r in pseudonyms.replace_personal_data(docs).collect()]
    assert all(re.fullmatch(pseudonyms.PATTERNS["ssn"], t) for t in got) and len(set(got)) == len(rows)


def test_pseudonyms_depend_on_the_key(spark):
    docs = spark.createDataFrame([("4111 1111 1111 1111",)], "text string")  # a made-up card number
    got = [pseudonyms.replace_personal_data(docs).first().text for _ in range(2)]
    try:
        for key in ("one", "two"):
            spark.conf.set(pseudonyms.KEY_SETTING, key)
            got.append(pseudonyms.replace_personal_data(docs).first().text)
    finally:
        spark.conf.unset(pseudonyms.KEY_SETTING)
    assert got[0] == got[1] and len(set(got)) == 3


def test_card_numbers_beside_other_digits_get_pseudonyms(spark):
    # made-up card numbers, security codes, dates and phone numbers
    card = "4111 1111 1111 1111"
    rows = [card, f"{card} 123", f"{card} 12/27", f"12345 {card}", f"{card} 974-555-3436", f"{card} 10.0.0.1", f"{card} {card} 7", "1 " * 5000]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [r.text for r in pseudonyms.replace_personal_data(docs).orderBy("doc_id").collect()]
    other = got[0]
    assert other != card and got[1:4] == [f"{other} 123", f"{other} 12/27", f"12345 {other}"] and got[6] == f"{other} {other} 7"
    assert got[4].startswith(other) and "974-555-3436" not in got[4] and got[5].startswith(other) and "10.0.0.1" not in got[5]
    assert [len(t) for t in got if "." not in t] == [len(t) for t in rows if "." not in t]


def test_vector_searches(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16)).round(3)
    vectors[300:330] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [float("nan")] * 16), (1100, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * vectors)
    want, near = [], set()
    for q in range(0, 600, 50):
        ids = np.delete(np.arange(600), q)
        score = (whole @ whole[q])[ids]
        want += [(q, r + 1, ids[j], score[j]) for r, j in enumerate(np.lexsort((ids, -score))[:5])]
        cosine = (vectors @ vectors[q] / np.linalg.norm(vectors, axis=1)).round(9)[ids]
        near |= {(q, ids[j]) for j in np.lexsort((ids, -cosine))[:5]}
    assert sorted(map(tuple, block_pruning.top_products(table).collect())) == want
    got = {(r.query_id, r.vec_id) for r in permutation_index.nearest_neighbours(table).collect()}
    assert len(got & near) >= 0.9 * len(near)


def test_pages_lose_everything_around_the_article(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li>Home</li></ul></nav><div class='ad'>Buy</div>"
        "<article><h1>Head {0}</h1><p>One &amp; <b>two</b>\n {0}<br>three</p><div class='comments'>Nice</div><p>{0} end</article><footer>f</footer></body></html>"
    )
    rows = [(i, f"http://h{i % 2}.example.com/{i}", page.format(f"n{i}")) for i in range(20)] + [(90, None, None), (91, "x", "")]
    got = {r.page_id: r for r in page_wrappers.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(20):
        assert got[i].text == f"Head n{i}\n\nOne & two n{i} three\n\nn{i} end" and got[i].n_chars == len(got[i].text)
    assert got[90].text == got[91].text == ""


def test_repeated_rows_lose_no_document(spark):
    rng = random.Random(8)
    long = [" ".join(words(rng, 120)) for _ in range(3)]
    rows = [(i, t, "en", None, len(t)) for i, t in [(1, long[0]), (1, long[0]), (2, long[1]), (None, long[2]), (None, long[2])]]
    docs = spark.createDataFrame(rows, SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    by_id = lambda found: sorted(((r.doc_id or 0, r.text) for r in found.collect()))
    once = [(0, long[2])] * 2 + [(1, long[0]), (2, long[1])]
    assert by_id(stages["near_copies"](spark, docs, "")) == once
    assert by_id(stages["repeated_text"](spark, docs, "")) == sorted([*once, (1, long[0])])
    assert stages["personal_data"](spark, docs, "").count() == 5
    assert stages["packing"](spark, docs, "").count() == 5


def test_rows_without_id_or_labels_keep_their_language(spark):
    texts = ["the cat and the dog", "12 !?", None, "where the wind is"]
    for lang in ("en", None):
        rows = [(i, t, lang, None, None) for i in (*range(20), None) for t in texts]
        kept = language_id.with_known_language(spark.createDataFrame(rows, SCHEMA)).collect()
        assert Counter((r.doc_id, r.text) for r in kept if r.doc_id is None) == Counter((None, t) for t in (texts[0], texts[3]))
        assert {r.doc_id for r in kept} == {*range(20), None}


def test_missing_language_is_filled_with_the_predicted_one(spark):
    texts = {"en": "the cat and the dog with what they think", "de": "der Hund und die Katze schlafen nicht"}
    rows = [(i, texts[k], k if i < 90 else None, None, None) for i in range(100) for k in [("en", "de")[i % 2]]]
    kept = language_id.with_known_language(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(i, ("en", "de")[i % 2]) for i in range(100)}


def test_passages_of_fifty_words_are_cut_from_the_corpus(spark):
    rng = random.Random(9)
    passage, own = " ".join(words(rng, 51)), [" ".join(words(rng, 20)) for _ in range(6)]
    rows = [(i, f"{t}{i}{passage}{i}{t}" if i < 3 else t, "en", None, None) for i, t in enumerate(own)]
    kept = suffix_dedup.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in kept} == {i: f"{t}{i}{i}{t}" if i < 3 else t for i, t in enumerate(own)}
    assert all(r.n_chars == len(r.text) for r in kept if r.doc_id < 3)
