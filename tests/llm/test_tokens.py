"""Token ids and sequences of the packing operator.  All texts are made up for the tests."""

from __future__ import annotations

import random
from array import array
from functools import cache

import pytest
from tokenizers import Tokenizer

from tabular_ml.llm.packing import encoder, plan_slots
from tabular_ml.llm.queries import tokenizer_path

ODD = ["", " ", " \n\t ", "a<|endoftext|>b <|endoftext|>", "<|endoftext|", " " * 1_000_000, "x" + "\n" * 20_000 + "y", "don't 12é　x\u0085z",
       " " * 9_999 + "a", "é" * 3000, "👨‍👩‍👧 ﷺ"]


def test_ids_equal_those_of_the_tokenizer():
    with open(tokenizer_path(), encoding="utf-8") as file:
        spec = file.read()
    library, own, draw = Tokenizer.from_str(spec), encoder(spec), random.Random(2)
    texts = ODD + ["".join(draw.choice(" aB1é.\n\t'中") for _ in range(draw.randint(1, 30))) for _ in range(2000)]
    for text in texts:
        assert array("I", own(text)).tolist() == library.encode(text, add_special_tokens=False).ids, text[:50]


def fewest_sequences(lengths: tuple[int, ...], capacity: int) -> int:
    """Try every way to fill the next sequence, which holds the longest piece."""
    @cache
    def fewest(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        best = len(left)

        def fill(rest: tuple[int, ...], room: int, skipped: tuple[int, ...]) -> None:
            nonlocal best
            if not rest:
                best = min(best, 1 + fewest(tuple(sorted(skipped, reverse=True))))
                return
            if rest[0] <= room:
                fill(rest[1:], room - rest[0], skipped)
            fill(rest[1:], room, (*skipped, rest[0]))

        fill(left[1:], capacity - left[0], ())
        return best

    return fewest(tuple(sorted(lengths, reverse=True)))


@pytest.mark.parametrize("seed", range(5))
def test_small_sets_need_hardly_more_sequences_than_the_fewest(seed):
    draw, more = random.Random(seed), 0
    for _ in range(60):
        lengths = [draw.randint(1, 12) for _ in range(draw.randint(1, 8))]
        slots = plan_slots({n: lengths.count(n) for n in set(lengths)}, 12)
        filled: dict[int, int] = {}
        for length, _, count, first, offset in slots:
            for sequence in range(first, first + count):
                filled[sequence] = filled.get(sequence, 0) + length
        assert sum(filled.values()) == sum(lengths) and max(filled.values()) <= 12
        more += len(filled) - fewest_sequences(tuple(lengths), 12)
    assert 0 <= more <= 2
