"""The secret scanner against plain regular expressions over whole texts, on made-up secrets."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from centrum.llm import secret_scan
from centrum.llm.secret_scan import BASE58, BASE62

PATTERNS = {
    "assign": (re.compile(secret_scan.GENERAL_KINDS[0].pattern.pattern.decode(), re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def plain_spans(text):
    """All spans of the general kinds, by trying every pattern everywhere."""
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), place, kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def in_base(number, digits, size):
    out = b""
    while len(out) < size:
        number, d = divmod(number, len(digits))
        out = digits[d : d + 1] + out
    return out.decode()


def scan(spark, texts, **columns):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs.repartition(3), **columns).collect()
    assert len(found) == len(texts)
    return {r.doc_id: [tuple(s) for s in r.spans] for r in found}


def test_spans_are_those_of_the_plain_patterns(spark):
    rng = random.Random(7)
    bits = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "api-key", "AKIA", "akia", "A", "=", ":", " ", '"', "'", "é", "ſecret", "toKen"]
    bits += ["deadbeef" * 3, "0123456789abcdef", "x9Y", "QWERTY12345678", "\n", "/+._-", "…", "f"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(60))) for _ in range(1500)]
    texts += [None, "", "toke", "n=abcdefgh", "token=abcdefgh", "a" * 23, "a" * 24, "é " * 100_000 + "secret: abcdef" + " x" * 100_000, "token=" * 5000]
    texts += ["secret" + " " * 50_000 + "x", "password=token:abcdefgh"]
    found = scan(spark, texts)
    assert {i: plain_spans(t) for i, t in enumerate(texts)} == found
    assert sum(map(len, found.values())) > 1000


def test_secrets_with_a_checksum_need_the_right_one(spark):
    # made-up tokens and keys
    rng = random.Random(1)
    body = "".join(rng.choices(BASE62.decode(), k=30))
    token = body + in_base(zlib.crc32(body.encode()), BASE62, 6)
    wrong = token[:-1] + ("a" if token[-1] != "a" else "b")
    key = b"\x80" + bytes(rng.choices(range(256), k=32))
    key += hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    wallet = in_base(int.from_bytes(key, "big"), BASE58, 51)
    texts = [f"é ghp_{token}", f"ghp_{wrong}", f"ghp_{token}x", f"(npm_{token})", f"to {wallet}.", f"to {wallet[:-1]}1.", f"to x{wallet}", f"NPM_{token}"]
    found = {i: [s for s in spans if s[0] not in PATTERNS] for i, spans in scan(spark, texts).items()}
    want = {0: [("code_host", 2, 42)], 3: [("package_host", 1, 41)], 4: [("wallet", 3, 54)]}
    assert found == {i: want.get(i, []) for i in range(len(texts))}


def test_odd_rows_get_their_own_result(spark):
    rows = [(None, "token=abcdef", "x"), (1, "token=abcdef", "x"), (1, "token=abcdef", "x")]
    docs = spark.createDataFrame(rows, "id long, body string, spans string")
    found = secret_scan.find_secrets(docs, "id", "body")
    assert sorted((r.id or 0, [tuple(s) for s in r.spans]) for r in found.collect()) == [(i, [("assign", 0, 12)]) for i in (0, 1, 1)]
    assert secret_scan.find_secrets(docs.limit(0), "id", "body").count() == 0
