"""Token ids of whole texts, by the tokenizers library with repeated words encoded once.

Byte-pair merges never cross the borders that the tokenizer's own splitting
puts between words, so a word's ids depend on the word alone.  Most words of a
corpus repeat; keeping their ids makes long runs of text several times faster
to encode, with the same ids.  Where the tokenizer allows it, many texts are
encoded at once, and each different word of them is looked up once.
"""

from __future__ import annotations

import ctypes
import gc
import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from geoevents.llm.text_batches import Texts

ID = np.dtype("<u4")
KEPT_WORDS = 300_000

# How a byte-level tokenizer with use_regex splits text.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same classes for text up to LAST_LATIN, where all Unicode versions agree.
LAST_LATIN = "\u024f"
LATIN_CLASSES = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ɏ", r"\p{N}": "0-9²³¹¼-¾", r"\s": r"\t-\r \x85\xa0"}

# A splitting pattern that always parts ASCII letters from ASCII punctuation other than the apostrophe.
LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BLANK = 0x20
# ASCII white space as spaces; FOLDED also has A-Z as a-z.
SPACED = np.arange(256, dtype=np.uint8)
SPACED[0x09:0x0E] = BLANK
FOLDED = SPACED.copy()
FOLDED[65:91] += 32
# 2 for a-z and 3 for that punctuation, so that the product of neighbours is 6 where one meets the other.
KIND = np.array([2 if 97 <= n <= 122 else 3 if 32 < n < 127 and n != 39 and not chr(n).isalnum() else 0 for n in range(256)], np.uint8)


class Whole(Exception):
    """A text whose white space must be split in one go."""


def latin(pattern: str) -> re.Pattern:
    """The splitting pattern with its character classes spelled out for Latin text."""
    pattern = re.sub(r"(?<!\[\^)(?<!\[)\\(p\{[LN]\}|s)(?!\\|\])", r"[\\\1]", pattern).replace(r"\S", r"[^\s]")
    for name, members in LATIN_CLASSES.items():
        pattern = pattern.replace(name, members)
    return re.compile(pattern)


class TextEncoder(dict):
    """Maps each word to its ids as little-endian 32-bit integers; encode() takes whole texts."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        super().__init__()
        self.kept_words = kept_words
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path) as file:
            form = json.load(file)
        first = form["pre_tokenizer"] or {"type": None}
        inner = first.get("pretokenizers", [first])
        kinds = [x["type"] for x in inner]
        self.spaced = kinds == ["ByteLevel"] and inner[0]["use_regex"] and not inner[0]["add_prefix_space"] and not form["normalizer"]
        self.bare = kinds == ["Split", "ByteLevel"] and inner[0]["behavior"] == "Removed" and inner[0]["invert"] \
            and not inner[1]["use_regex"] and [x["type"] for x in form["normalizer"]["normalizers"]] == ["NFC", "Replace", "Lowercase"]
        self.letter_runs = self.bare and inner[0]["pattern"]["Regex"] == LETTER_RUNS
        self.pattern = latin(inner[0]["pattern"]["Regex"] if self.bare else BYTE_LEVEL_PATTERN)
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {n: level.pre_tokenize_str(chr(n))[0][0][-1] for n in range(128)}
        self.letters |= {n: level.pre_tokenize_str(bytes([0xC2 + (n >= 0xC0), n & 0xBF]).decode())[0][0][-1] for n in range(128, 192)}
        self.letters |= {n: level.pre_tokenize_str(chr((n & 0x1F) << 6 | 0x80))[0][0][0] for n in range(0xC2, 0xCA)}
        self.ids = [n.to_bytes(4, "little") for n in range(self.size)]
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.older_parts: dict[str, bytes] = {}

    @property
    def size(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def spelled(self) -> list[bytes]:
        """The bytes that each id of a byte-level tokenizer stands for."""
        byte = {letter: bytes([n]) for n, letter in self.letters.items()}
        return [b"".join([byte.get(letter, letter.encode()) for letter in self.tokenizer.id_to_token(n)]) for n in range(self.size)]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def split(self, word: str) -> list[str]:
        """The pieces that merges stay within, spelled as the model spells bytes."""
        if self.spaced:
            if not word or word[0].isspace():
                raise Whole
            if word.isascii() and word.isalpha():
                return [self.letters[32] + word]
            word = " " + word
        elif self.letter_runs and word.isascii() and word.isalpha():
            return [word.lower()]
        if not word.isascii() and max(word) > LAST_LATIN:
            word = self.tokenizer.normalizer.normalize_str(word) if self.bare else word
            return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        found = self.pattern.findall(word.lower() if self.bare else word)
        return [part if part.isalpha() and part.isascii() else part.encode().decode("latin-1").translate(self.letters) for part in found]

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            parts = self.split(word)
            # Without spaces, a word of one part is spelled as that part, so it needn't be kept twice.
            ids = self.tokens(parts[0]) if self.bare and len(parts) == 1 else b"".join([self.part(part) for part in parts])
        if len(self) >= self.kept_words:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def tokens(self, part: str) -> bytes:
        return b"".join([self.ids[token.id] for token in self.model.tokenize(part)])

    def part(self, part: str) -> bytes:
        if (ids := self.parts.get(part)) is None:
            if (ids := self.older_parts.get(part)) is None:
                ids = self.tokens(part)
            if len(self.parts) >= self.kept_words:
                self.older_parts, self.parts = self.parts, {}
            self.parts[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids without special tokens; none for a null text."""
        if not text:
            return b""
        if self.bare:
            return b"".join(map(self.__getitem__, text.split(" ")))
        if self.spaced:
            first, *rest = text.split(" ")
            try:
                return self.whole(first) + b"".join(map(self.__getitem__, rest))
            except Whole:
                pass
        return self.whole(text)

    def encode_column(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where those of each text begin, with the end of the last."""
        if not self.letter_runs:
            each = [self.encode(texts.data[start:end].tobytes().decode()) for start, end in zip(texts.offsets, texts.offsets[1:])]
            return np.frombuffer(b"".join(each), ID), np.cumsum([0, *(len(ids) // 4 for ids in each)])
        starts, words = cut_words(texts)
        found = words.dictionary_encode()
        each = [self[word] for word in found.dictionary.to_numpy(zero_copy_only=False)]
        counts, word = np.fromiter(map(len, each), np.int64, len(each)) // 4, found.indices.to_numpy()
        first, count = (np.cumsum(counts) - counts)[word], counts[word]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = np.frombuffer(b"".join(each), ID)[np.repeat(first - ends[:-1], count) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, texts.offsets)]


def cut_words(texts: Texts) -> tuple[np.ndarray, pa.Array]:
    """The texts cut before white space, at their own ends and between letters and punctuation: positions and words without spaces.

    Letters are in lower case, except before a character that isn't ASCII and could combine with them.
    """
    data = FOLDED[texts.data]
    before_other = np.flatnonzero(texts.data[1:] >= 128)
    data[before_other] = SPACED[texts.data[before_other]]
    space, kind = data == BLANK, KIND[data]
    begins = space.copy()
    begins[1:] |= kind[1:] * kind[:-1] == 6
    begins[texts.offsets[:-1][texts.offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    spaces, letters = space[starts], data[~space]
    offsets = np.append(starts - np.cumsum(spaces) + spaces, len(letters))
    return starts, pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str, kept_words: int = KEPT_WORDS) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per Python process; each 100,000 kept words take about 35 MB."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path, kept_words)
    return _encoders[path]


def forget_encoders() -> None:
    """Return the memory of this process's encoders, and what Arrow and the C library keep for reuse; the next use loads them again."""
    _encoders.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    # Only glibc has it.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in the folder, by default that of the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

