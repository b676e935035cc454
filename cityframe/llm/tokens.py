"""Token ids of texts with public tokenizer files, word by word, so that repeated words are encoded once.

Both supported kinds of tokenizer never join characters across the start of a run of white
space, so a text's tokens are those of its words in order.  Ids are looked up for the distinct
words of many texts at a time.  Where white space belongs to the tokens, a word has that before it.
"""

from __future__ import annotations

import os
import re
import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cityframe.llm.text import split_before_space, split_words

#: Latin and Cyrillic letters, whose spelling never depends on their neighbours.
_LETTERS = [c for c in map(chr, [*range(0x41, 0x250), *range(0x400, 0x482)]) if c.isalpha()]


class WordEncoder:
    """Ids of texts, equal to those of the tokenizer on the whole text without added tokens."""

    _loaded: dict[str, "WordEncoder"] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_space = not self._library([" \n"])[0]
        self.tails: dict[str, list[int]] = {"": []}
        self.letters = self._spellings()
        stem = f"[{''.join(map(chr, self.letters))}]+"
        probes = ["a", "The", "queue", "Zyxwv", "iPhone", "HTML", "re", "\xc9t\xe9", "stra\xdfe,", "it'", "end.\"", "Who?!"]
        if self.letters and not self.drops_space:  # a space belongs to the word after it
            self.letters[ord(" ")] = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0].removesuffix("a")
            stem = f" ?{stem}"
            probes += [f" {p}" for p in probes]
        self.plain = re.compile(f"({stem})([{re.escape(string.punctuation)}]{{0,4}})") if self.letters else None
        if self.plain and self._encode(probes, list) != self._library(probes):
            self.plain = None

    @classmethod
    def load(cls, path: str) -> "WordEncoder":
        """One encoder per file and worker process, so that tasks share its memory."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _library(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _spellings(self) -> dict[int, str]:
        """How the vocabulary spells each letter that the tokenizer keeps in one piece."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not splitter:
            return {}
        pieces = {c: splitter.pre_tokenize_str(normalizer.normalize_str(c) if normalizer else c) for c in _LETTERS}
        return {ord(c): p[0][0] for c, p in pieces.items() if len(p) == 1}

    def _encode(self, words: list[str], value) -> list:
        """What ``value`` makes of each word's ids.  Letters, and punctuation after them, skip the library's general path
        for the vocabulary's merges where the two agree."""
        if not self.plain:
            return list(map(value, self._library(words)))
        found, others, merge = [], [], self.tokenizer.model.tokenize
        for match in map(self.plain.fullmatch, words):
            if match is None:
                others.append(len(found))
                found.append(None)
                continue
            stem, tail = match.groups()
            if tail not in self.tails:
                self.tails[tail] = self._library([tail])[0]
            ids = [t.id for t in merge(stem.translate(self.letters))]
            found.append(value(ids + self.tails[tail] if tail else ids))
        for at, ids in zip(others, self._library([words[i] for i in others])):
            found[at] = value(ids)
        return found

    def _words(self, texts: pa.Array, value) -> tuple[list, pa.Array, np.ndarray]:
        """What ``value`` makes of each distinct word's ids, which of them each word is, and where each text's words begin."""
        words, first = split_words(texts) if self.drops_space else split_before_space(texts)
        coded = words.dictionary_encode()
        return self._encode(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), value), coded.indices, first

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as unsigned little-endian 32-bit integers; none for a null."""
        distinct, words, first = self._words(texts, _packed)
        ids = pa.array(distinct, pa.large_binary()).take(words)
        bounds = np.concatenate(([0], np.cumsum(pc.binary_length(ids))))[first].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [data[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text; 0 for a null."""
        distinct, words, first = self._words(texts, len)
        ids_before = np.concatenate(([0], np.cumsum(np.array(distinct, dtype=np.int64)[words])))
        return np.diff(ids_before[first])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenizer_path(name: str) -> str:
    """A file of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
