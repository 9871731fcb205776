"""Token counts of whole documents by a compiled finite-state tokenizer.

The tokenizer's state at any point of a text is what it has read since it last
started anew, which it does before white space that follows other text. A text is cut
into chunks of even length, wherever that falls, and each chunk becomes a map from the
state before it to the state after it and the tokens counted in between. Chunks are
read without knowing the state they begin in. Maps compose in any grouping, so a scan
joins neighbours in pairs until one map is left for the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.token_machine import RESTART, TokenMachine, token_machine
from staylens.llm.words import small_batches

CHUNK_CHARS = 1 << 14
_LAST_RESTART = re.compile(r".*\S(?=[^\S\x1c-\x1f])", re.DOTALL)


class StateMap(NamedTuple):
    """What a chunk does to the state it is entered in.

    ``head`` continues that state up to where the tokenizer first starts anew; ``tokens``
    follow whatever came before, and ``state`` is left at the end. Without such a point
    ``state`` is None and the whole chunk, ``head``, is added to the state before.
    """

    head: str
    tokens: int = 0
    state: str | None = None


def chunk_map(machine: TokenMachine, chunk: str) -> StateMap:
    first = RESTART.search(chunk)
    if first is None:
        return StateMap(chunk)
    last = _LAST_RESTART.match(chunk).end()
    return StateMap(chunk[: first.start()], machine.count(chunk[first.start() : last]), chunk[last:])


def compose(machine: TokenMachine, one: StateMap, next_one: StateMap) -> StateMap:
    """The map of two neighbouring chunks as one."""
    if one.state is None:
        return next_one._replace(head=one.head + next_one.head)
    state = one.state + next_one.head
    if next_one.state is None:
        return one._replace(state=state)
    return StateMap(one.head, one.tokens + machine.count(state) + next_one.tokens, next_one.state)


def text_tokens(machine: TokenMachine, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
    """Number of tokens of ``text``; the same for every ``chunk_chars``."""
    if any(RESTART.search(special) for special in machine.special):
        return machine.count(text)  # white space may lie within a token
    maps = [chunk_map(machine, text[at : at + chunk_chars]) for at in range(0, len(text), chunk_chars)]
    while len(maps) > 1:
        pairs = [compose(machine, *pair) for pair in zip(maps[::2], maps[1::2])]
        maps = pairs + maps[2 * len(pairs) :]
    return sum(machine.count(m.head) + m.tokens + machine.count(m.state or "") for m in maps)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``tokenizer_json`` is the path of a byte-level BPE file, read once where this is
    called and sent to the executors; its size is the vocabulary's. Special strings
    inside texts count as one token each. A null text counts as empty; repeated rows
    and null ids are kept; other columns are ignored.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = token_machine(spec.value)
        for batch in small_batches(batches, "text"):
            texts = batch.column("text").fill_null("")
            totals = [text_tokens(machine, text) for text in texts.to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(totals, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
