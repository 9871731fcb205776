"""Counts by composed chunk maps against the tokenizers library. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from staylens.llm.token_counts import chunk_map, compose, text_tokens
from staylens.llm.token_machine import token_machine

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["the", "It's", "we'll", "2024", "½", " ", "  ", "\n", "\t \n", "\x1c", "\x85", "!?", "_", "中文字", "é", "😀", "<|endoftext|>", " ", "'", "re", "antidisestablishment"]


@pytest.fixture(scope="module")
def machine():
    with open(TOKENIZER, encoding="utf-8") as file:
        return token_machine(file.read())


def made_up_texts(count: int) -> list[str]:
    source = random.Random(11)
    return ["", " ", "a", *("".join(source.choices(PARTS, k=source.randint(1, 40))) for _ in range(count))]


def test_counts_do_not_depend_on_where_texts_are_cut(machine):
    library = Tokenizer.from_file(TOKENIZER)
    for text in made_up_texts(400):
        want = len(library.encode(text, add_special_tokens=False).ids)
        assert {text_tokens(machine, text, size) for size in (1, 2, 3, 7, 20, 1 << 14)} == {want}, repr(text)


def test_maps_compose_in_any_grouping(machine):
    for text in made_up_texts(100):
        a, b, c = (chunk_map(machine, text[at : at + len(text) // 3 + 1]) for at in (0, len(text) // 3 + 1, 2 * (len(text) // 3 + 1)))
        assert compose(machine, compose(machine, a, b), c) == compose(machine, a, compose(machine, b, c))


def test_long_texts_with_and_without_white_space(machine):
    library = Tokenizer.from_file(TOKENIZER)
    for text in ("ab" * 60_000, "some words here. " * 8_000, "x" * 40_000 + " " * 40_000 + "y"):
        assert text_tokens(machine, text) == len(library.encode(text, add_special_tokens=False).ids)
