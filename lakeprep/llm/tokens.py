"""Encode texts with a byte-level BPE file of the ``tokenizers`` library, inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched
from string import punctuation

import numpy as np

#: Tokenizer file in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"
#: Ends every document.
END_ID = 0
#: Pieces of text that a worker process remembers, about 200 bytes each.
REMEMBERED = 1_000_000

#: Texts encoded together.
TOGETHER = 200

_MARK = "<|endoftext|>"
#: End of the Latin, Greek and Cyrillic letters, on which all versions of Unicode agree.
_LAST_LETTER = "\u052f"
#: A byte-level vocabulary writes each byte as a letter: those that don't print, in turn, as letters from U+0100 on.
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(x for x in range(0x100) if x not in _PRINTED)}
_BLANK = chr(_BYTE_LETTERS[0x20])


def default_tokenizer() -> str:
    """Path of the tokenizer file, from the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Text to ids, with a memory of the ids of single words.

    A byte-level BPE file first splits a text so that white space only starts a
    piece. A text whose white space is all single blanks and line feeds can
    therefore be encoded word by word, each with the white space before it. New
    words are encoded by the library, many in one call; all other texts go to the
    library whole. Words of letters skip the library's costly search for pieces, as
    they are one piece each. Punctuation after them is a piece of its own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.parted = Tokenizer.from_file(path)
        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True  # their strings in a text are ordinary text
        self.mark = self.parted.token_to_id(_MARK)
        small = self.plain.get_vocab_size(with_added_tokens=True) <= 1 << 16
        self.dtype = np.dtype("<u2" if small else "<u4")
        self.known: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.plain.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode words that aren't known yet."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
            self.tails.clear()
        known, stems, others = self.known, {}, []
        for word in words:
            stem = word.rstrip(punctuation)
            if stem.isalpha() and (stem.isascii() or max(stem) <= _LAST_LETTER):
                stems[word] = stem
            else:
                others.append(word)
        self._learn_lettered(list({stem for stem in stems.values() if stem not in known}))
        for word, stem in stems.items():
            if word != stem:
                tail = word[len(stem) :]
                if tail not in self.tails:
                    self.tails[tail] = self._whole(tail)
                known[word] = known[stem] + self.tails[tail]
        self._learn_others(others)

    def _learn_lettered(self, words: list[str]) -> None:
        """Encode words that are one piece each. The vocabulary's model takes them without a search for pieces."""
        tokenize, ids, ends = self.plain.model.tokenize, [], []
        for word in words:
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids += [token.id for token in tokenize(_BLANK + letters)]
            ends.append(len(ids))
        if words:
            self._remember(words, np.array(ids, self.dtype), np.array([0, *ends[:-1]]), np.array(ends))

    def _learn_others(self, words: list[str]) -> None:
        if not words:
            return
        # A word is kept without the blank before it; one after a line feed is kept with the feed.
        texts = [w if w[0] == "\n" else f" {w}" for w in words]
        ids = np.array(self.parted.encode_batch_fast([_MARK.join(texts)], add_special_tokens=False)[0].ids, self.dtype)
        ends = np.append(np.flatnonzero(ids == self.mark), len(ids))
        self._remember(words, ids, np.append(0, ends[:-1] + 1), ends)

    def _remember(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw, width = ids.tobytes(), self.dtype.itemsize
        slices = map(slice, (starts * width).tolist(), (ends * width).tolist())
        self.known.update(zip(words, map(raw.__getitem__, slices), strict=True))

    def _by_word(self, text: str) -> list[str] | None:
        """The text cut before each blank and line feed, or None if that could change its ids."""
        flat = text.replace("\n", " ")
        # Printable text has no white space but blanks.
        if not flat.isprintable() or "  " in flat or flat[0] == " " or flat[-1] == " " or _MARK in text:
            return None
        return text.replace("\n", " \n").split(" ")

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, without an end id; null is an empty text."""
        for some in batched(texts, TOGETHER):
            yield from self._encode(some)

    def _encode(self, texts: tuple[str | None, ...]) -> list[np.ndarray]:
        found: list = []
        new: set[str] = set()
        for text in texts:
            words = self._by_word(text) if text and self.mark is not None else None
            if words is None:
                found.append(self._whole(text) if text else b"")
                continue
            first = self._whole(words.pop(0))  # no blank before it
            ids = list(map(self.known.get, words))
            if None in ids:
                new.update(w for w, x in zip(words, ids, strict=True) if x is None)
                found.append((first, words, ids))
            else:
                found.append(first + b"".join(ids))
        if new:
            self._learn(list(new))
            for i, x in enumerate(found):
                if isinstance(x, tuple):
                    first, words, ids = x
                    known = self.known
                    found[i] = first + b"".join([known[w] if y is None else y for w, y in zip(words, ids, strict=True)])
        return [np.frombuffer(x, self.dtype) for x in found]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker process's encoder for a tokenizer file; kept between tasks."""
    return Encoder(path)
