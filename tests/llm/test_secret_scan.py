"""The secret scan against plain searches over the same texts."""

import os
import random
import re
import string

from quarry.llm import secret_scan

FORMS = {"assign": (r"""(?ia:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
         "access": (r"(AKIA[A-Z0-9]+)", 20), "hex": (r"([0-9a-f]+)", 24)}


def made_up_texts():
    """Invented texts in which invented credentials, digests and names are strewn."""
    rng = random.Random(3)
    letters = string.ascii_letters + string.digits
    parts = ["password: hunter2x", "API_KEY='ab/c+d=='", "token = abc", "ſecret=longenough", "secret==value99", "AKIA",
             "AKIA" + "Q7" * 8, "xAKIA" + "Z" * 20 + "b", "é" * 3, "deadbeef" * 4, "deadbeef" * 3 + "g", "0" * 23, "\n", "passwd:",
             "apikey:apikey:apikey", "Token\t=x", "word", "😀"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", ", "]) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    return [None, "", *texts, "".join(rng.choices("0123456789abcdef", k=300_000)), "".join(rng.choices(letters, k=300_000))]


def test_forms_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string, start int").repartition(3)
    got = {r.doc_id: r.spans for r in secret_scan.find_secrets(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = sorted((m.start(), list(FORMS).index(kind), m.end()) for kind, (form, least) in FORMS.items()
                      for m in re.finditer(form, text or "") if len(m[1]) >= least)
        assert [(s.start, secret_scan.KINDS.index(s.kind), s.end) for s in got[i] if s.kind != "token"] == want
        ends = [(s.start, s.end) for s in got[i] if s.kind != "token"]
        assert all(e <= s.start or b >= s.end for s in got[i] if s.kind == "token" for b, e in ends)


def test_random_strings_stand_out():
    tokens = secret_scan.token_counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(4)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=24)) for _ in range(500)]
    assert sum(bool(secret_scan.random_spans(f"use {k} now", tokens, 1.8)) for k in keys) >= 490
    harmless = ["d41d8cd98f00b204e9800998ecf8427e", "D41D8CD98F00B204E9800998ECF8427E", "123e4567-e89b-12d3-a456-426614174000",
                "getElementsByTagName", "MAX_RETRIES_PER_REQUEST", "src/components/Button2/index", "2024-03-01/2024-04-01",
                "Donaudampfschiffahrt", "ISBN978-3-16-148410-0", "=" * 60, "=" * 60 + "aB3"]
    assert not any(secret_scan.random_spans(text, tokens, 1.8) for text in harmless)


def test_empty_table(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id string, text string")).collect() == []
