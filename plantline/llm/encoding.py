"""Token ids of whole texts, with the ids of repeated words remembered.

A byte-pair tokenizer never merges across the boundaries its split pattern
draws, and a space followed by a visible character always starts a new piece.
A text may therefore be cut at those spaces and each part encoded alone; the
ids joined are the ids of the whole text.  Natural text repeats its words, so
remembering the ids of each part is several times faster than encoding every
text from the start.

A run of letters is one piece as well.  A new word therefore goes straight to the
tokenizer's model, without the search for pieces, and marks after it are looked up.
"""

from __future__ import annotations

import re
from array import array
from itertools import chain

from pyspark import Broadcast
from pyspark.sql import SparkSession

# A space that is followed by white space or by nothing does not start a piece.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_PIECE_START = re.compile(r" (?=\S)")
# Western letters, and ASCII marks that follow them without further letters.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([\x00-@\[-`{-\x7f]*)")

# Estimated bytes that one Python worker may spend on remembered parts.
MEMORY = 192 << 20
_ENTRY = 190
# Parts that the tokenizer gets at once: what it returns takes many times the memory of the ids in it.
_AT_ONCE = 1 << 14

_encoders: dict[str, PartEncoder] = {}


class PartEncoder:
    """Encode texts with a ``tokenizers`` model, part by part.

    ``keeps_space`` tells whether the tokenizer encodes the space before a
    word (byte-level models) or drops white space.
    """

    def __init__(self, model: str, keeps_space: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.keeps_space = keeps_space
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        # How the model spells accented letters and the space before a word.
        spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.accented = {ord(c): spelled(c)[0][0] for c in map(chr, range(0xC0, 0x100)) if _WORD.fullmatch(c)}
        self.space = spelled(" a")[0][0][:-1] if keeps_space else ""
        self.known: dict[str, bytes] = {}
        self.first: dict[str, bytes] = {} if keeps_space else self.known
        self.room = MEMORY

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        parts = [self._parts(text or "") for text in texts]
        heads = [p.pop(0) for p in parts] if self.keeps_space else []
        used = set(chain.from_iterable(parts))
        self._learn(self.first, set(heads), "")
        self._learn(self.known, used, " " if self.keeps_space else "")
        known, first = self.known.__getitem__, self.first
        ids = [b"".join(map(known, p)) for p in parts]
        if self.keeps_space:
            ids = [first[head] + rest for head, rest in zip(heads, ids)]
        if self.room < 0:
            self._forget(used)
        return ids

    def _forget(self, used: set[str]) -> None:
        """Keep the parts of the last texts alone, which hold the common words, or nothing if they are many."""
        kept = {part: self.known[part] for part in used}
        self.known.clear()
        self.first.clear()
        self.room = MEMORY - sum(_size(part, ids) for part, ids in kept.items())
        if self.room < MEMORY // 2:
            self.room = MEMORY
        else:
            self.known.update(kept)

    def _parts(self, text: str) -> list[str]:
        if self.keeps_space and _LOOSE_SPACE.search(text):
            return _PIECE_START.split(text)
        return text.split(" ")

    def _learn(self, known: dict[str, bytes], parts: set[str], before: str) -> None:
        rest = []
        for part in parts.difference(known):
            if word := _WORD.fullmatch(part):
                letters, marks = word.groups()
                ids = self._word(letters, self.space if before else "")
                if marks:
                    if marks not in self.first:
                        self._encode(self.first, [marks], "")
                    ids += self.first[marks]
                known[part] = ids
                self.room -= _size(part, ids)
            else:
                rest.append(part)
        for start in range(0, len(rest), _AT_ONCE):
            self._encode(known, rest[start : start + _AT_ONCE], before)

    def _word(self, letters: str, space: str) -> bytes:
        """Ids of a word of western letters."""
        if self.normalizer:
            letters = self.normalizer.normalize_str(letters)
        if not letters.isascii():
            letters = letters.translate(self.accented)
        return array("I", [token.id for token in self.model.tokenize(space + letters)]).tobytes()

    def _encode(self, known: dict[str, bytes], parts: list[str], before: str) -> None:
        for part, found in zip(parts, self.tokenizer.encode_batch_fast([before + p for p in parts], add_special_tokens=False)):
            known[part] = ids = array("I", found.ids).tobytes()
            self.room -= _size(part, ids)


def _size(part: str, ids: bytes) -> int:
    return _ENTRY + 2 * len(part) + len(ids)


def ship_model(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file (a few MB, whatever the corpus) to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(model: str, keeps_space: bool) -> PartEncoder:
    """The encoder of this worker process; kept between tasks."""
    if model not in _encoders:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        _encoders.clear()
        _encoders[model] = PartEncoder(model, keeps_space)
    return _encoders[model]


def in_lots(rows: list, sizes: list[int], most: int):
    """Consecutive slices of ``rows`` whose sizes add up to ``most`` or to one row."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield rows[start:i]
            start, total = i, 0
        total += size
    if rows[start:]:
        yield rows[start:]
