"""Fast tokenisation of large corpora with a public tokenizer file.

For tokenizers that never join text across white space, the ids of a text are
the ids of its words in order.  Corpora repeat most of their words, so each
worker keeps the ids of those it has seen.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_WORDS = 1_000_000
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([.,]?)")


def _word_encoder(path: str) -> Callable[[str], bytes]:
    """The ids of one word (32-bit), by the tokenizer's own steps.

    A plain word, Latin letters with at most one full stop or comma, skips the
    general steps: its letters are lower-cased and spelled as the tokenizer
    spells each of them.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    normalize, split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    letters = [chr(c) for c in range(256) if re.match(f"[{LETTERS}]", chr(c))]
    spelling = {ord(c): "".join(piece for piece, _ in split(normalize(c))) for c in letters}

    def piece_ids(piece: str) -> bytes:
        return array("I", [t.id for t in tokenize(piece)]).tobytes()

    marks = {mark: b"".join(piece_ids(p) for p, _ in split(mark)) for mark in ("", ".", ",")}

    def encode(word: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(word):
            return piece_ids(plain[1].translate(spelling)) + marks[plain[2]]
        if any(s in word for s in special):
            return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return b"".join(piece_ids(piece) for piece, _ in split(normalize(word)))

    return encode


class WordTable:
    """The ids of the words seen so far, as flat arrays.

    Once it holds ``MAX_WORDS`` words it starts anew, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ends, self.ids = np.zeros(1, np.int64), np.array([], np.uint32)

    def places(self, words: pa.Array) -> np.ndarray:
        """The row of each of the distinct ``words``, after adding the new ones."""
        if len(self.words) > MAX_WORDS:
            self.clear()
        found = pc.index_in(words, value_set=self.words)
        rows = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(rows < 0)
        if len(new):
            fresh = words.take(pa.array(new))
            ids = [self.encode(w) for w in fresh.to_pylist()]
            rows[new] = len(self.words) + np.arange(len(new))
            self.words = pa.concat_arrays([self.words, fresh])
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])
        return rows


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to one flat array of ids and the number of ids of each text.

    The result equals encoding every text whole, without special tokens added,
    for tokenizers that lower-case, drop white space and separate letters from
    punctuation.  A worker uses one encoder for all its tasks.
    """
    known = WordTable(_word_encoder(path))

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        used = known.places(words.dictionary)[words.indices.to_numpy()]
        count = known.ends[used + 1] - known.ends[used]
        ends = np.cumsum(count)
        flat = known.ids[np.repeat(known.ends[used] - ends + count, count) + np.arange(count.sum())]
        edges = np.concatenate([[0], ends])[lists.offsets.to_numpy()]
        return flat, np.diff(edges)

    return encode
