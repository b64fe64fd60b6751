"""Token ids of whole texts, through a bounded cache of words."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

ID_BYTES = 4

# A word that needs no splitting inside its letters, and the ASCII marks behind it. Any
# other character may belong to the letters, like an accent written on its own.
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]*)")


class WordTokenizer(dict):
    """Encodes texts as little-endian 32-bit token ids.

    Text repeats its words, so each word is encoded once and then looked up. Words
    not seen for a whole cache generation are forgotten. The tokenizer must be one
    for which spaces and line ends always separate words.
    """

    CACHE = 700_000

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # Byte-level vocabularies write the bytes 0x80-0xA0 and 0xAD as letters of their own.
        self._spelling = {b: 0x100 + n for n, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
        self._older: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}
        probe = ["straße", "façon", "plain", "àéîõü"]
        self._by_model = [self._letters(w) for w in probe] == [self._whole(w) for w in probe]

    def encode(self, text: str) -> bytes:
        if len(self) > self.CACHE:
            self._older = dict(self)
            self.clear()
            self._marks.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word.lower()) if self._by_model else None
        if not plain:
            return self._whole(word)
        letters, marks = plain.groups()
        if marks not in self._marks:
            self._marks[marks] = self._whole(marks)
        return self._letters(letters) + self._marks[marks]

    def _whole(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes:
        """The ids of a lower-case word, straight from the vocabulary's merges."""
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self._spelling)
        return _packed([t.id for t in self._tokenizer.model.tokenize(spelled)])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process for the file at ``path``."""
    return WordTokenizer(path)
