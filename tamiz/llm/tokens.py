"""Token ids of whole texts, with a cache of the ids of words already seen."""

from __future__ import annotations

import os
import re
import struct

from tokenizers import Tokenizer

#: Words in a worker's cache before it starts anew. The words of the cache before that one stay
#: at hand until then, so frequent words are never lost; both take about 170 MB at most.
CACHE_WORDS = 350_000
#: Runs of letters or marks inside words that a worker remembers.
CACHE_RUNS = 50_000
# A space before a letter or digit always begins a new piece in the split rules of byte-level and
# word-level BPE vocabularies, so texts can be encoded in the parts between such places.
_PART = re.compile(r" (?=[^\W_])")
# So does a space before any other character that is no white space. Texts where this pattern finds
# a space before white space or the end are encoded in the larger parts.
_GAP = re.compile(r" (?:\s|\Z)")
# Letters of alphabets without marks that join letters, and punctuation that no split rule joins with a letter.
_LETTERS = [chr(c) for c in range(0x41, 0x530) if chr(c).isalpha()]
_MARKS = r'.,;:!?%&#$*()"/-'


class Encoder(dict):
    """Encodes texts with a ``tokenizers`` file. As a mapping it holds word -> ids as bytes."""

    _loaded: dict[str, "Encoder"] = {}

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._earlier: dict[str, bytes] = {}
        # What the model gets for a letter, and for the space before a word.
        pieces = {c: self._prepared(c) for c in _LETTERS}
        self._letters = {ord(c): p[0] for c, p in pieces.items() if len(p) == 1}
        self._space = self._prepared(" a")[0].removesuffix(self._letters[ord("a")])
        letters = "".join(map(chr, self._letters))
        self._head = re.compile(f"[{letters}]+")
        self._run = re.compile(rf"[{re.escape(_MARKS)}]+|[{letters}]+|\n(?!\s)")
        self._runs: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> "Encoder":
        """The encoder of a file, read once per worker process."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _prepared(self, text: str) -> list[str]:
        """The normalised pieces of a text, as the model gets them."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _encode(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, letters: str, before: str = "") -> bytes:
        """The ids of a word of known letters, which needs no step but the model's."""
        ids = [token.id for token in self._model.tokenize(before + letters.translate(self._letters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _inner(self, run: str) -> bytes:
        """The ids of a run of letters or marks that follows another one without a space."""
        if run not in self._runs:
            if len(self._runs) >= CACHE_RUNS:
                self._runs.clear()
            self._runs[run] = self._word(run) if ord(run[0]) in self._letters else self._encode(run)
        return self._runs[run]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self._earlier = dict(self)
            self.clear()
        ids = self._earlier.get(word)
        if ids is None:
            # Most new words are letters and marks, whose runs are pieces of their own.
            head = self._head.match(word)
            end = head.end() if head else 0
            if end == len(word):
                ids = self._word(word, self._space)
            elif end and sum(map(len, runs := self._run.findall(word, end))) == len(word) - end:
                first = head[0]
                ids = self.get(first) or self._earlier.get(first) or self._word(first, self._space)
                ids += b"".join(map(self._inner, runs))
            else:
                ids = self._encode(" " + word)
        self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers; none for NULL."""
        if not text:
            return b""
        first, *rest = _PART.split(text) if _GAP.search(text) else text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, rest))
