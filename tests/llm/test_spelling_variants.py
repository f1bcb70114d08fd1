"""Spelling variants against all pairs of words.  All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from tabular_ml.llm.spelling_variants import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else len(a) + 1 == len(b) and a[i:] == b[i + 1:])


def expected(texts, min_length, min_count, ratio):
    counts = Counter(w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= ratio * n[w]:
            form[w] = best
    out = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return sorted(out)


def test_variants_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    words = ["".join(draw.choice("aabcé") for _ in range(draw.randint(4, 8))) for _ in range(40)]
    texts = [None, "", " \n", "Short É", "ab" * 20_000]
    for word in words:
        for step in range(4):  # each edit is about five times as rare as the word before it
            texts += [f"{word.upper() if i % 2 and word.isascii() else word}, x" for i in range(5 ** (4 - step) // 2)]
            i = draw.randrange(len(word))
            word = word[:i] + draw.choice(["", "a", "b" + word[i], "é"]) + word[i + 1:]
    docs = spark.createDataFrame([(t, 1) for t in texts + texts[:9]], "text string, n int").repartition(3)
    for min_length, min_count, ratio in ((4, 2, 5), (6, 1, 2), (2, 3, 3)):
        found = spelling_variants(docs, min_length, min_count, ratio).collect()
        want = expected(texts + texts[:9], min_length, min_count, ratio)
        assert sorted(map(tuple, found)) == want
        assert any(root not in (word, form) for word, form, root, *_ in want)


def test_texts_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("1 2 3",)], "text string")
    assert spelling_variants(docs).isEmpty()
    assert spelling_variants(docs.limit(0)).isEmpty()
