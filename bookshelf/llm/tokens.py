"""Byte-level BPE ids of whole texts, encoded word by word with a cache.

A byte-level BPE vocabulary never merges across the end of a run of letters, or across
the border between a visible character and the white space after it. So the ids of a text are
the ids of its words, each with what stands before it, put end to end. A corpus repeats its
words, so each worker encodes a word once and looks it up afterwards.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

ID_BYTES = 4

# A word ends with its last letter; what follows it is the next word's, or one of its own before white space.
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ɏ"
_WORD = re.compile(rf"[\t-\r ]*(?:[^\t-\r {_LETTERS}]*[{_LETTERS}]+|[^\t-\r {_LETTERS}]+)|[\t-\r ]+")
_ASCII_SPACE = frozenset("\t\n\x0b\x0c\r ")
# Texts with other letters, or with white space beyond ASCII, can have ids that cross these borders
# and are encoded in one piece.
_OTHER = re.compile("[\x1c-\x1f\x85\xa0\xaa\xb5\xbaɐ-‏ -  -￿\U00010000-\U0010ffff]")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the setting ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids; equal to encoding each text in one call.

    ``max_cached`` bounds the memory of the cache: it is emptied when it is full, which
    costs time but changes no ids.
    """

    def __init__(self, path: str, max_cached: int = 1_000_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._max_cached = max_cached
        self._cache: dict[str, bytes] = {}
        size = self._tokenizer.get_vocab_size()
        self._id_lengths = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(size)])
        self._has_added = re.compile("|".join(
            re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()) or r"(?!)")

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Cache the ids of new words: one call for all that can stand in one text."""
        joined = [w for w in words if w[0] in _ASCII_SPACE and w[-1] not in _ASCII_SPACE]
        alone = [w for w in words if not (w[0] in _ASCII_SPACE and w[-1] not in _ASCII_SPACE)]
        for word, ids in zip(alone, self._ids(alone)):
            self._cache[word] = ids.tobytes()
        if joined:
            ids = self._ids(["".join(joined)])[0]
            # Every character of a vocabulary entry stands for one byte of text.
            ends = np.cumsum(self._id_lengths[ids])
            cuts = np.searchsorted(ends, np.cumsum([len(w.encode()) for w in joined]), side="left") + 1
            data, start = ids.tobytes(), 0
            for word, cut in zip(joined, (cuts * ID_BYTES).tolist()):
                self._cache[word] = data[start:cut]
                start = cut

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts as bytes (null: none), for some texts at a time."""
        words = [[] if not t or _OTHER.search(t) or self._has_added.search(t) else _WORD.findall(t)
                 for t in texts]
        if len(self._cache) > self._max_cached:
            self._cache.clear()
        new = set().union(*words).difference(self._cache)
        if new:
            self._learn(list(new))
        ids = self._cache.__getitem__
        return [b"".join(map(ids, w)) if w else self._ids([t])[0].tobytes() if t else b""
                for w, t in zip(words, texts)]

    def encode_stream(self, texts: Iterable[str | None], chars: int = 1_000_000) -> Iterator[bytes]:
        """Like ``encode`` for any number of texts, holding the words of about ``chars`` characters at once."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text or "")
            if size >= chars:
                yield from self.encode(group)
                group, size = [], 0
        yield from self.encode(group)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process for one tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)
