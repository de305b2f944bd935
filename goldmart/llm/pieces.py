"""SentencePiece encoding that knows where each piece lies in the original text, and decoding.

The model normalises a text by longest-prefix look-ups in its character map
and reports which source character each normalised one came from. Pieces cut
the normalised text without gaps, so their lengths give their bounds there, and
the alignment carries those bounds back to bytes of the text as it was.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Characters encoded at a time, which bounds a task's memory whatever the texts' lengths; a longer text goes alone.
CHUNK = 1 << 20


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str | None = None) -> bytes:
    """Contents of a model file, which travel with the job so that executors need no copy of the file."""
    with open(path or default_model(), "rb") as f:
        return f.read()


@lru_cache(1)
def _processor(model: bytes) -> tuple[SentencePieceProcessor, np.ndarray]:
    """The model, and the bytes of normalised text that each piece covers."""
    sp = SentencePieceProcessor(model_proto=model)
    ids = range(sp.get_piece_size())
    if not any(map(sp.is_byte, ids)):
        raise ValueError("the model has no byte pieces, so unknown characters have no length")
    sizes = [1 if sp.is_byte(i) else 0 if sp.is_control(i) or sp.is_unknown(i) else len(sp.id_to_piece(i).encode()) for i in ids]
    return sp, np.array(sizes)


def _char_starts(text: str) -> np.ndarray:
    """Byte offset of each character of ``text``, then its length in bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def piece_spans(sp: SentencePieceProcessor, sizes: np.ndarray, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each piece in the bytes of ``text``; pieces that share a character share its span."""
    normal, source = sp.normalize(text, with_offsets=True)
    ends = np.cumsum(sizes[ids])
    starts = ends - sizes[ids]
    normal_starts, source_starts = _char_starts(normal), _char_starts(text)
    aligned = source_starts[np.append(np.array(source, np.int64)[: len(normal)], len(source_starts) - 1)]
    first = np.searchsorted(normal_starts, starts, "right") - 1
    after = np.searchsorted(normal_starts, ends, "left")
    return aligned[first], aligned[after]


def _chunks(texts: list[str]) -> Iterator[slice]:
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, starts, ends)``: the piece ids of each whole text, closed by the end id, and their byte spans.

    Nothing is sampled or cut. A null text counts as empty and gives the end id
    alone, whose span is empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp, sizes = _processor(model)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in _chunks(texts):
                encoded = [np.array(ids, "i4") for ids in sp.encode(texts[part], add_eos=True, num_threads=1)]
                spans = [piece_spans(sp, sizes, text, ids) for text, ids in zip(texts[part], encoded)]
                bounds = pa.array(np.cumsum([0, *map(len, encoded)]), pa.int32())
                columns = (encoded, [s for s, _ in spans], [e for _, e in spans])
                lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(c), pa.int32())) for c in columns]
                yield pa.RecordBatch.from_arrays([batch["id"][part], *lists], ["id", "ids", "starts", "ends"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    encoded = texts.mapInArrow(encode, f"id {kind}, ids array<int>, starts array<int>, ends array<int>")
    return encoded.withColumnRenamed("id", id_col)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Text of an array of piece ids; control ids give no text, and null gives an empty one."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sp, _ = _processor(model)
        for batch in batches:
            yield pd.Series([sp.decode(x.tolist()) for x in batch], dtype=object)

    return decode(F.coalesce(ids, F.array().cast("array<int>")))
