"""Token ids of texts, with a memory of words already encoded."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# A Latin-1 word up to its last letter or digit, then only punctuation.  The vocabulary never
# joins the two, so they can be encoded apart.  Beyond Latin-1 it may: lower-case U+0130 ends in a mark.
_PARTS = re.compile(r"(.*[^\W_])([!-/:-@\[-`{-~]*)", re.S)
_MOST = 1_000_000


class WordEncoder:
    """Encodes texts word by word, for vocabularies whose tokens never cross white space.

    Most words of a corpus repeat, and looking one up is far cheaper than encoding it.  The
    ids are kept as little-endian 32-bit numbers, and are those that the tokenizer gives for the
    whole text: special tokens written in a text count as such.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {"": b""}
        self.bar = self.ids("|")[0]

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn_parts(self, parts: list[str]) -> None:
        plain = [p for p in parts if "|" not in p]
        for start in range(0, len(plain), 256):
            some = plain[start : start + 256]
            ids = np.array(self.ids(" | ".join(some)), "<u4")
            ends = [*np.flatnonzero(ids == self.bar).tolist(), len(ids)]
            self.parts.update((p, ids[a + 1 : b].tobytes()) for p, a, b in zip(some, [-1, *ends], ends))
        self.parts.update((p, np.array(self.ids(p), "<u4").tobytes()) for p in parts if "|" in p)

    def _split(self, word: str) -> tuple[str, str]:
        """The parts of a word to encode apart; one part if it goes beyond Latin-1 or may hold a special token."""
        low = word.lower()
        plain = max(word) < "\u0100" and not any(token in low for token in self.special)
        found = _PARTS.fullmatch(low) if plain else None
        return found.groups() if found else (word, "")

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > _MOST:
            self.known, self.parts = {"": b""}, {"": b""}
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(self.known)
        pairs = {w: self._split(w) for w in new}
        self._learn_parts(list({p for pair in pairs.values() for p in pair}.difference(self.parts)))
        self.known.update((w, self.parts[a] + self.parts[b]) for w, (a, b) in pairs.items())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, kept from task to task."""
    return WordEncoder(definition)
