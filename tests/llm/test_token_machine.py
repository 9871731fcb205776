"""Memory of the compiled tokenizer while it encodes."""

from __future__ import annotations

import random
import tracemalloc

from staylens.llm.queries import tokenizer_file
from staylens.llm.token_machine import LONG_WORD, TokenMachine


def test_encoding_new_words_keeps_little():
    """Words too long to be remembered leave only a bounded table of token pairs."""
    with open(tokenizer_file(), encoding="utf-8") as file:
        machine = TokenMachine(file.read())
    source = random.Random(3)
    words = ["".join(source.choices("abcdefghijklmnopqrstuvwxyz", k=LONG_WORD + 1)) for _ in range(600)]
    tracemalloc.start()
    try:
        decoded = [b"".join(machine.bytes_of[int.from_bytes(ids[i : i + 4], "little")] for i in range(0, len(ids), 4)) for ids in map(machine.encode, words)]
        kept, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert decoded == [word.encode() for word in words]
    assert kept < 16 << 20
