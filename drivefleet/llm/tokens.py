"""Encode whole texts with a tokenizer file, remembering the ids of words already seen."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words remembered in each of two generations per Python worker.
REMEMBERED_WORDS = 120_000
#: Characters that composing and lower-casing treat alike wherever they stand.
PLAIN = re.compile("[!-~À-ɏ]+")


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Maps each word of a text (bytes) to its token ids as unsigned 32-bit integers.

    Works for tokenizers that lower-case and drop white space, as no token then spans two
    words; `encode` gives exactly the ids that the tokenizer gives for the whole text.
    For other tokenizers it encodes the text in one piece.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        super().__init__()
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.alphabet = byte_alphabet()
        settings = json.loads(definition)
        lower = "Lowercase" in [n["type"] for n in (settings.get("normalizer") or {}).get("normalizers", [])]
        steps = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [])
        split = next((s for s in steps if s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"]), None)
        self.split = regex.compile(split["pattern"]["Regex"]) if split and lower else None

    def encode(self, text: bytes) -> bytes:
        if self.split is None or b"<|" in text:  # may hold a special token
            return self._whole(text.decode())
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word.isalpha():
                ids = self._piece(word.lower().decode())
            elif PLAIN.fullmatch(text := word.decode()):
                pieces = self.split.findall(text.lower())
                ids = self._piece(pieces[0]) if len(pieces) == 1 else b"".join([self[p.encode()] for p in pieces])
            else:
                ids = self._whole(text)
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        shown = piece if piece.isascii() else "".join(map(self.alphabet.__getitem__, piece.encode()))
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer."""
    return WordEncoder(definition)


def read_tokenizer(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file; `folder` defaults to the TOKENIZER_DIR variable.

    The driver reads it and sends it along, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id and n_tokens of every whole text; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            sizes = [len(encoder.encode(text.as_buffer().to_pybytes())) // 4 for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(count, f"doc_id {_type(docs, 'doc_id')}, n_tokens long")


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
