"""Token ids of whole texts, encoded word by word through a cache."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer


class KnownWords:
    """Encoded forms of words. New ones are encoded many at a time; of the last `limit` words those in use stay known."""

    def __init__(self, encode: Callable[[list[str]], list[bytes | None]], limit: int = 150_000):
        self.encode, self.limit = encode, limit
        self.now: dict[str, bytes | None] = {}
        self.before: dict[str, bytes | None] = {}

    def joined(self, words: list[str]) -> bytes:
        """Encoded words one after another. Raises TypeError if one of them has no encoding of its own."""
        try:
            return b"".join(map(self.now.__getitem__, words))
        except KeyError:
            self.learn(words)
            return b"".join(map(self.now.__getitem__, words))

    def learn(self, words: list[str]) -> None:
        new = [w for w in dict.fromkeys(words) if w not in self.now]
        if len(self.now) > self.limit:
            self.before, self.now = self.now, {}
            new = list(dict.fromkeys(words))
        self.now |= {w: self.before[w] for w in new if w in self.before}
        new = [w for w in new if w not in self.before]
        self.now |= zip(new, self.encode(new))


class ByteBpe:
    """Ids by a byte-level BPE vocabulary file of the tokenizers library, as little-endian 32-bit integers.

    Such a vocabulary never joins a character to a single space after it, so a
    text can be cut before each space that starts a word. Texts with other runs
    of white space are encoded whole. Words are encoded by tiktoken with the
    file's own merges, which is several times faster and gives equal ids.

    The strings of special tokens in a text become those tokens, as the library
    does by default, or with `plain` are text like any other.
    """

    def __init__(self, path: str, plain: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.fast = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=_ranks(path), special_tokens={})
        self.later = KnownWords(self._later)

    def _later(self, words: list[str]) -> list[bytes | None]:
        encode = self.fast.encode_ordinary
        return [None if not w or w[0].isspace() else np.array(encode(" " + w), "<u4").tobytes() for w in words]

    def ids(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if first and not any(s in text for s in self.special):
            try:
                return np.array(self.fast.encode_ordinary(first), "<u4").tobytes() + self.later.joined(rest)
            except TypeError:  # a space before white space
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


#: How byte-level vocabularies of this kind split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a byte-level vocabulary, whose file writes bytes as printable characters."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    special = {t["content"] for t in model["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    return {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=2)
def byte_bpe(path: str, plain: bool = False) -> ByteBpe:
    """One vocabulary for all tasks of a Python worker."""
    return ByteBpe(path, plain)
