"""Encode texts into subword pieces with byte spans in the source, and back.

The tokenizer's own normaliser applies the longest-prefix rules of its
compiled character map and records where each normalised character came from.
Pieces tile the normalised text, so that record projects every piece onto the
bytes of the original text.  A model without such a map needs no record.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.arrow import add_columns

MODEL_FILE = "piece_bpe_32k.model"
SPANS = T.StructType([
    T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("starts", T.ArrayType(T.IntegerType())),
    T.StructField("ends", T.ArrayType(T.IntegerType())),
])


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@cache
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


@cache
def _piece_widths(model: bytes) -> np.ndarray:
    """Normalised UTF-8 bytes that each piece covers; -1 if the id does not tell."""
    pieces = _processor(model)
    widths = np.empty(pieces.get_piece_size(), np.int64)
    for i in range(len(widths)):
        if pieces.is_byte(i):
            widths[i] = 1
        elif pieces.is_unknown(i):
            widths[i] = -1
        else:
            widths[i] = 0 if pieces.is_control(i) else len(pieces.id_to_piece(i).encode())
    return widths


@cache
def _source_widths(model: bytes) -> np.ndarray | None:
    """Source bytes that each piece covers, if the model changes only spaces.

    Without a character map and with all spaces kept, a piece always stands for
    the same bytes.  Other models need the record of their normaliser: None.
    """
    from sentencepiece import sentencepiece_model_pb2

    rules = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        return None
    pieces, mark = _processor(model), "\u2581"
    marks = [pieces.id_to_piece(i).count(mark) for i in range(pieces.get_piece_size())]
    return _piece_widths(model) - (len(mark.encode()) - 1) * np.array(marks)


def _char_starts(text: str) -> np.ndarray:
    """Byte offset of every character of ``text``, and of its end."""
    data = np.frombuffer(text.encode(), np.uint8)
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def _spans(model: bytes, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Source byte span of each piece of one text."""
    normalised, origin = _processor(model).normalize(text, with_offsets=True)
    widths = _piece_widths(model)[ids]
    if (widths < 0).any():
        pieces = _processor(model).encode(text, return_type="proto").pieces
        return np.array([p.begin for p in pieces]), np.array([p.end for p in pieces])
    source = np.minimum(np.fromiter(origin, np.int64, len(origin)), len(text))
    if not text.isascii():
        source = _char_starts(text)[source]
    target = _char_starts(normalised)
    edges = np.append(0, np.cumsum(widths))
    char = np.searchsorted(target, edges, side="right") - 1
    inside = edges - target[char]
    begin = source[char[:-1]] + inside[:-1]
    end = source[char[1:]] + inside[1:]
    return begin, end


def _all_spans(model: bytes, texts: list[str], ids: list[np.ndarray], joined: np.ndarray) -> list[np.ndarray]:
    """Starts and ends of the pieces of all texts, end to end.

    A text that holds the mark for a space itself needs the normaliser's record.
    """
    widths = _source_widths(model)
    if widths is None or any("\u2581" in t for t in texts) or (_piece_widths(model)[joined] < 0).any():
        spans = [_spans(model, t, i) for t, i in zip(texts, ids) if len(i)]
        return [np.concatenate([np.zeros(0, int), *(s[k] for s in spans)]) for k in (0, 1)]
    edges = np.append(0, np.cumsum(widths[joined]))
    sizes = np.array([len(i) for i in ids])
    before = np.repeat(edges[np.cumsum(sizes) - sizes] + 1, sizes)
    return [np.maximum(edges[:-1] - before, 0), edges[1:] - before]


def encode_texts(
    df: DataFrame, model_path: str, text: str = "text", output: str = "pieces", decoded: str | None = None
) -> DataFrame:
    """``df`` with ``output``: struct of piece ids and their source byte spans.

    With ``decoded``, a column of that name holds the text that the ids decode
    to.  It is made in the same pass, so each task needs one Python worker only.

    Ids equal those of the tokenizer library for the whole text, without begin
    or end marks.  A null or empty text has no pieces.  The model (below 1 MB)
    reaches the tasks as part of their code.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def compute(texts: pa.Array) -> list[pa.Array]:
        values = ["" if t is None else t for t in texts.to_pylist()]
        all_ids = _processor(model).encode(values, return_type="numpy", num_threads=1)
        joined = np.concatenate([np.zeros(0, np.int32), *all_ids])
        columns = [joined, *_all_spans(model, values, all_ids, joined)]
        bounds = pa.array(np.append(0, np.cumsum([len(i) for i in all_ids])), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, pa.array(c, pa.int32())) for c in columns]
        made = [pa.StructArray.from_arrays(lists, names=SPANS.names)]
        if decoded:
            made.append(pa.array(_processor(model).decode([i.tolist() for i in all_ids], num_threads=1) if values else [], pa.string()))
        return made

    added = [T.StructField(output, SPANS), *([T.StructField(decoded, T.StringType())] if decoded else [])]
    return add_columns(df, [text], T.StructType(added), compute)


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """``df`` with ``output``: the text that the tokenizer decodes from ``ids``.

    Null ids decode to an empty text.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def compute(lists: pa.Array) -> list[pa.Array]:
        values = [i or [] for i in lists.to_pylist()]
        return [pa.array(_processor(model).decode(values, num_threads=1) if values else [], pa.string())]

    return add_columns(df, [ids], T.StructType([T.StructField(output, T.StringType())]), compute)


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Digest of each document's piece ids and of the text decoded from them."""
    encoded = encode_texts(docs.select("doc_id", "text"), model_path, decoded="decoded")
    return encoded.select("doc_id", "decoded", F.col("pieces.ids").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
