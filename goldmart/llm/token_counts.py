"""Token counts for the parts of a document, from one encoding of the whole document.

Counting each part alone would cut tokens at its borders and give another sum.
Here a document is encoded once, the tokens' byte spans are joined with the
parts' spans, and a token that crosses a border is allotted by a stated rule,
so the parts add up to the document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern's matcher overflows on about a million successive blanks; runs of this length are encoded without it.
LONG_RUN = 100_000
_LONG_RUNS = regex.compile(rf"\p{{White_Space}}{{{LONG_RUN},}}")
#: Who gets a token that crosses a border: the part with its first byte, with its last byte, or each by its bytes.
RULES = ("first", "last", "share")


def read_ranks(path: str | None = None) -> bytes:
    """Contents of a vocabulary file, which travel with the job."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(1)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The encoding, the same for a text that is one piece of the pattern, and each token's length in bytes."""
    pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(pairs.values()) + 1, np.int64)
    sizes[list(pairs.values())] = [len(token) for token in pairs]
    encoding, piece = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=pairs, special_tokens={}) for p in (PATTERN, "(?s).+"))
    return encoding, piece, sizes


def encode(text: str, ranks: bytes) -> list[int]:
    """Tokens of ``text``.

    White space is a piece of its own up to its last character, which belongs
    to what follows, so the text can be cut there.
    """
    encoding, piece, _ = _encoding(ranks)
    tokens, done = [], 0
    for run in _LONG_RUNS.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode_ordinary(text[done : run.start()]) + piece.encode_ordinary(text[run.start() : end])
        done = end
    return tokens + encoding.encode_ordinary(text[done:])


def tokens_before(at: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens belong before each byte offset in ``at``, given the offsets where tokens end."""
    if rule == "first":
        return np.searchsorted(np.append(0, ends[:-1]), at, "left") if len(ends) else np.zeros(len(at))
    if rule == "last":
        return np.searchsorted(ends, at, "right")
    return np.interp(at, np.append(0, ends), np.arange(len(ends) + 1))


def count_tokens(docs: DataFrame, ranks: bytes, fields: tuple[str, ...] = ("text",), id_col: str = "doc_id", rule: str = "first") -> DataFrame:
    """``(id, field, section, start_byte, end_byte, tokens)`` for each line of each field.

    The ``fields`` of a row are joined by line breaks and encoded as one
    document; a line's section includes the break that ends it. ``section``
    counts from 0 in each field. A null field counts as empty and has one empty
    section.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def sections(row: tuple[str, ...]) -> tuple[list[np.ndarray], int]:
        sizes = _encoding(ranks)[-1]
        ends = np.cumsum(sizes[np.array(encode("\n".join(row), ranks), np.int64)])
        lines = [[len(line) + 1 for line in text.encode().split(b"\n")] for text in row]
        bounds = np.cumsum([0, *(n for field in lines for n in field)])
        bounds[-1] -= 1
        place = [np.repeat(np.arange(len(lines), dtype="i4"), [len(f) for f in lines]), np.concatenate([np.arange(len(f), dtype="i4") for f in lines])]
        return [*place, bounds[:-1], bounds[1:], np.diff(tokens_before(bounds, ends, rule)).astype("f8")], len(bounds) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sections(row) for row in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            if found:
                ids = batch["id"].take(pa.array(np.repeat(np.arange(len(found)), [n for _, n in found])))
                field, *rest = (np.concatenate(c) for c in zip(*(columns for columns, _ in found)))
                names = pa.array(fields).take(pa.array(field))
                yield pa.RecordBatch.from_arrays(
                    [ids, names, *map(pa.array, rest)], ["id", "field", "section", "start_byte", "end_byte", "tokens"]
                )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), *(F.coalesce(f, F.lit("")).alias(f"f{i}") for i, f in enumerate(fields)))
    counted = rows.mapInArrow(count, f"id {kind}, field string, section int, start_byte long, end_byte long, tokens double")
    return counted.withColumnRenamed("id", id_col)
