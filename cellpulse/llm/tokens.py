"""Encode texts to token ids inside tasks."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import regex
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
TEXTS_AT_ONCE = 256
MEMORY_BYTES = 150_000_000  # of remembered words in one Python process
WORD_START = re.compile(r" (?=\S)")
# How a byte-level tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters whose class is the same in every version of Unicode; words of others go to the tokenizer whole.
PLAIN_WORD = re.compile("[\n\x21-\x7e¡-ɏ]*")


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the byte-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's description. It travels to the tasks, so that only the Spark driver needs the file."""
    with open(tokenizer_path(path), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(0x100 + i) for i in range(0x100))
    return {byte: chr(byte) if byte in own else next(others) for byte in range(0x100)}


class WordIds(dict):
    """The ids of each word after a space, as little-endian unsigned 32-bit integers; found when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.merge, self.characters = tokenizer, tokenizer.model.tokenize, byte_characters()
        self.split, self.held = regex.compile(SPLIT_PATTERN).findall, 0

    def __missing__(self, word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word):
            parts = [p.encode().decode("latin-1").translate(self.characters) for p in self.split(f" {word}")]
            ids = array("I", [token.id for part in parts for token in self.merge(part)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(f" {word}", add_special_tokens=False).ids).tobytes()
        self[word] = ids
        self.held += 200 + 2 * len(word) + len(ids)
        return ids


class Encoder:
    """Encodes whole texts with a tokenizer and remembers the words it has met.

    A byte-level tokenizer without a normalizer always starts a new token at a space before a
    visible character, so a text's ids are those of its words in turn. Any other tokenizer gets
    each text as a whole. Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a process per core
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(description)
        before = parts.get("pre_tokenizer") or {}
        self.by_word = (parts["model"]["type"] == "BPE" and before.get("type") == "ByteLevel"
                        and before.get("use_regex", True) and not before.get("add_prefix_space")
                        and not parts.get("normalizer") and all(t.get("special") for t in parts.get("added_tokens") or []))
        self.words = WordIds(self.tokenizer) if self.by_word else None

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = [t or "" for t in texts[start:start + TEXTS_AT_ONCE]]
            tails = [WORD_START.split(t) if self.by_word else [t] for t in some]
            heads = self.tokenizer.encode_batch_fast([tail.pop(0) for tail in tails], add_special_tokens=False)
            for head, tail in zip(heads, tails):
                yield array("I", head.ids).tobytes() + b"".join(map(self.words.__getitem__, tail) if tail else ())
                if tail and self.words.held > MEMORY_BYTES:
                    self.words = WordIds(self.tokenizer)


_encoders: dict[str, Encoder] = {}


def encoder(description: str) -> Encoder:
    """This process's encoder for a tokenizer; it lives on from task to task."""
    if description not in _encoders:
        _encoders.clear()
        _encoders[description] = Encoder(description)
    return _encoders[description]
