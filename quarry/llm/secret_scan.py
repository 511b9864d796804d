"""Search texts for secrets: by form, and by how badly a tokenizer copes with them.

A byte-pair vocabulary spells words in few tokens and random strings in many.
Long strings with few characters per token are therefore likely keys, unless
they are digests or identifiers, which are just as irregular but harmless.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.corpus import id_and_text, slices
from quarry.session import ship_package

KINDS = ["assign", "access", "hex", "token"]
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
LONG_RUN = re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9]{20,}")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

# Hex digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST = re.compile("|".join(f"[0-9a-fA-F]{{{n}}}" for n in (32, 40, 56, 64, 96, 128)))
UUID = re.compile("[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}")
# A word, a number, or a word with a number at its end; signs join them to names, paths, dates and serial numbers.
NAME_PART = re.compile("(?:[A-Z]?[a-z]+|[A-Z]+)?[0-9]*")
SIGNS = re.compile("[+/_=-]+")

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 1000


@lru_cache(maxsize=1)
def token_counter(ranks_file: str) -> Callable[[str], int]:
    """Count a string's tokens under a ``.tiktoken`` vocabulary.

    Long strings are counted in blocks of 1000 characters, which adds at most
    one token for each and keeps the time proportional to the length.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: sum(len(encode(text[i:i + BLOCK])) for i in range(0, len(text), BLOCK))


def formed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of assigned values, access keys and long hex strings."""
    found = []
    if ":" in text or "=" in text:
        found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    for run in LONG_RUN.finditer(text):
        for kind, form in ((1, ACCESS_KEY), (2, HEX_RUN)):
            found += [(m.start(), kind, m.end()) for m in form.finditer(text, run.start(), run.end())]
    return sorted(found)


def identifies(word: str) -> bool:
    """Whether ``word`` is a digest, a UUID or a name rather than a random string."""
    return bool(DIGEST.fullmatch(word) or UUID.fullmatch(word) or all(map(NAME_PART.fullmatch, SIGNS.split(word))))


def random_spans(text: str, tokens: Callable[[str], int], most_chars: float) -> list[tuple[int, int, int]]:
    """Strings of 16 characters or more with at most ``most_chars`` for each token, without digests and identifiers."""
    found = []
    for m in CANDIDATE.finditer(text):
        word = m[0]
        if not identifies(word) and len(word) <= most_chars * tokens(word):
            found.append((m.start(), 3, m.end()))
    return found


def all_spans(text: str, tokens: Callable[[str], int], most_chars: float) -> list[tuple[int, int, int]]:
    """The formed spans, and the random ones that touch none of them, by start and kind."""
    formed = formed_spans(text)
    merged, at, reach = list(formed), 0, -1
    for span in random_spans(text, tokens, most_chars):
        while at < len(formed) and formed[at][0] < span[2]:
            reach, at = max(reach, formed[at][2]), at + 1
        if reach <= span[0]:
            merged.append(span)
    return sorted(merged)


def find_secrets(docs: DataFrame, ranks_file: str = "byte_bpe_multi_50k.tiktoken", most_chars: float = 1.8,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find likely secrets in every whole text: ``doc_id`` and ``spans``.

    Each span has its ``kind``, ``start`` and ``end`` (code points, end
    exclusive), in order of start and kind:

    * ``assign``: a value of six characters or more given to a name such as
      ``password`` or ``api_key``
    * ``access``: an access key, ``AKIA`` and at least 16 capitals or digits
    * ``hex``: 24 or more lower-case hex digits
    * ``token``: 16 or more characters of which the vocabulary in
      ``ranks_file`` needs one token for every ``most_chars`` or fewer.  Known
      digests, UUIDs and names built of words and numbers don't count, nor do
      strings that overlap a span of another kind.

    A relative ``ranks_file`` is looked up in the folder that the environment
    variable ``TOKENIZER_DIR`` names on each worker.  Null and empty texts have
    no spans.  Rows that repeat, or lack an id, each give a row of their own.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_counter(os.path.join(os.environ.get("TOKENIZER_DIR", ""), ranks_file))
        for batch in slices(batches):
            found = [[{"kind": KINDS[kind], "start": start, "end": end}
                      for start, kind, end in all_spans(text, tokens, most_chars)] if text else []
                     for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, spans)], ["doc_id", "spans"])

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind:string, start:bigint, end:bigint>>")
