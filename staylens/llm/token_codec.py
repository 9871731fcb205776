"""BPE encoding and decoding of whole documents as streaming transducers.

Encoding runs each piece of text through the compiled machine of
``token_machine``, which emits a token as soon as the merge list's lookahead shows
that no later byte can change it. Decoding maps ids to bytes and bytes to text
with an incremental UTF-8 decoder, which keeps at most one unfinished character.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm.token_machine import token_machine
from staylens.llm.words import small_batches

_DECODE_TOKENS = 1 << 16


def decode_ids(ids: bytes, bytes_of: dict[int, bytes]) -> str:
    """Text of little-endian 32-bit ids; unknown ids give nothing, broken UTF-8 gives U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    numbers = np.frombuffer(ids, "<u4")
    parts = []
    for at in range(0, len(numbers), _DECODE_TOKENS):
        run = numbers[at : at + _DECODE_TOKENS].tolist()
        try:
            parts.append(decoder.decode(b"".join(map(bytes_of.__getitem__, run))))
        except KeyError:
            parts.append(decoder.decode(b"".join(bytes_of.get(i, b"") for i in run)))
    return "".join(parts) + decoder.decode(b"", True)


def _spec(docs: DataFrame, tokenizer_json: str):
    with open(tokenizer_json, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _encoder(spec):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = token_machine(spec.value)
        for batch in small_batches(batches, "text"):
            ids = [machine.encode(text or "") for text in batch.column("text").to_pylist()]
            yield batch.drop_columns(["text"]).append_column("ids", pa.array(ids, pa.binary()))
        machine.forget()

    return encode


def _decoder(spec):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = token_machine(spec.value).bytes_of
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [decode_ids(ids or b"", bytes_of) for ids in part.column("ids").to_pylist()]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return decode


def _fields(rows: DataFrame, *names: str) -> str:
    return ", ".join(f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in names)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``: ids are little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids. Repeated rows and null ids are kept;
    other columns are ignored.
    """
    encode = _encoder(_spec(docs, tokenizer_json))
    return docs.select("doc_id", "text").mapInArrow(encode, f"{_fields(docs, 'doc_id')}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded ``text``; null ids give an empty text."""
    decode = _decoder(_spec(encoded, tokenizer_json))
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"{_fields(encoded, 'doc_id')}, ids binary, text string")


def encode_and_decode(docs: DataFrame, tokenizer_json: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``decode_documents`` of ``encode_documents``, with one Python worker a task instead of two.

    Columns named in ``keep`` stay beside doc_id.
    """
    spec = _spec(docs, tokenizer_json)
    encode, decode = _encoder(spec), _decoder(spec)
    fields = f"{_fields(docs, 'doc_id', *keep)}, ids binary, text string"
    return docs.select("doc_id", *keep, "text").mapInArrow(lambda batches: decode(encode(batches)), fields)
