"""Document operators against plain Python versions.  All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tabular_ml.llm import jaccard_join, neighbours
from tabular_ml.llm.decontamination import contaminated_documents
from tabular_ml.llm.imatch import add_fingerprints
from tabular_ml.llm.jaccard_join import _part_by_pivots, similar_documents
from tabular_ml.llm.substring_dedup import levels, remove_repeats

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD = [(None, "a b"), (None, None), (900001, None), (900002, ""), (900003, "a b"), (900003, "a b"), (900004, " \n ")]


def made_up_documents(seed: int) -> list[tuple[int | None, str | None]]:
    draw = random.Random(seed)
    vocabulary, rows = [f"w{i}" for i in range(60)], list(ODD)
    for _ in range(40):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([1, 2, 3, 5, 8, 12, 20, 40, 90, 200]))]
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                i = draw.randrange(len(copy) + 1)
                copy[i:i + draw.randint(0, 1)] = [draw.choice(vocabulary)]
            rows.append((len(rows) * 7, " ".join(copy)))
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, region string").repartition(4)


def components(rows, length, percent):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    parent = {}

    def root(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    for (a, s), (b, t) in itertools.combinations([(r[0], s) for r, s in zip(rows, sets, strict=True) if r[0] is not None], 2):
        if s and t and 100 * len(s & t) >= percent * len(s | t):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return sorted(((r[0], len(s), None if r[0] is None else root(r[0])) for r, s in zip(rows, sets, strict=True)), key=str)


@pytest.mark.parametrize("length, percent, region", [(4, 85, 4_000_000), (5, 80, 200), (3, 60, 4_000_000)])
def test_components_equal_those_of_all_pairs(spark, length, percent, region):
    rows = made_up_documents(length)
    found = similar_documents(table(spark, rows), length, percent, region_shingles=region).collect()
    assert sorted(map(tuple, found), key=str) == components(rows, length, percent)


def without_repeats(rows, window):
    order, first = [r[0] if r[0] is not None else 1 << 62 for r in rows], {}
    texts = [WORD.findall(text or "") for _, text in rows]
    for key, words in zip(order, texts, strict=True):
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            first[run] = min(first.get(run, key), key)
    for (doc, _), key, words in zip(rows, order, texts, strict=True):
        gone = {i + k for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < key for k in range(window)}
        yield doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("window", [5, 13, 30])
def test_repeated_windows_go_from_later_documents(spark, window):
    rows = made_up_documents(window)
    found = remove_repeats(table(spark, rows), window, chunk_bytes=4000).collect()
    assert sorted(map(tuple, found), key=str) == sorted(without_repeats(rows, window), key=str)


def test_levels_at_most_double():
    assert levels(13) == [7, 13] and levels(50) == [7, 13, 25, 50] and levels(3) == [3]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (similar_documents(empty), remove_repeats(empty), add_fingerprints(empty), contaminated_documents(empty, items)):
        assert result.count() == 0


def test_benchmark_items_are_found_with_other_values(spark):
    item = "Yesterday the farmer Eve bought 5 lb of apples from Jim and then gave Eve all 5 of them again."
    docs = [(1, f"Some words. {item}"), (2, "so " + item.replace("Eve", "Alice").replace("5", "12").replace("lb", "kg")),
            (3, "so " + item.replace("gave Eve all 5", "gave Carl all 7")), (4, "nothing of it"), (None, item), (5, None)]
    found = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame([(7, item), (7, item), (8, "too short")], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["exact"]) for r in found.collect()) == [(1, 7, True), (2, 7, False)]


def leaks(spark, docs, items):
    found = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id long, text string"))
    return sorted((r["doc_id"], r["item_id"], r["exact"]) for r in found.collect())


def test_benchmark_items_are_found_with_words_added_or_left_out(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(38)]
    item, middle = " ".join(words), " ".join(words[:19])
    far = " ".join([*words[:19], *["other"] * 60, *words[19:]])
    docs = [(1, item.replace(middle, f"{middle} added")), (2, " ".join(words[:18] + words[19:])),
            (3, item.replace(middle, f"{middle} \n\n")), (4, item.replace(middle, f"{middle} -")), (5, far)]
    assert leaks(spark, docs, [(7, item)]) == [(i, 7, True) for i in (1, 2, 3, 4)]


def test_items_that_repeat_themselves_are_found(spark):
    item = "so " + " and ".join(f"then {name} has {n} red apples" for name, n in
                                [("Anna", 12), ("Ben", 5), ("Carl", 7), ("Dora", 9), ("Emil", 3)])
    docs = [(1, item), (2, item.replace("Carl has", "Carl really has")), (3, item.replace("Anna", "Maria"))]
    assert leaks(spark, docs, [(7, item)]) == [(1, 7, True), (2, 7, True), (3, 7, False)]


def test_questions_are_found_with_other_names_and_numbers_anywhere(spark):
    item = "Anna has 12 apples. Ben gives Anna 5 more. How many apples does Anna have?"
    sums = "A jar holds 0.5 litres (or 2 cups) of milk! Is the sum of all jars in the shop more than 75?"
    names = item.replace("Anna", "Maria").replace("Ben", "Carl")
    docs = [(1, names), (2, f"So it goes: {names.replace('12', '0.25').replace('5 more', '8 more')}"), (3, item.lower()),
            (4, item.replace("does Anna", "does Dora")), (5, "(" + sums.replace("0.5", "0.7").replace("2", "3").replace("75", "90")),
            (6, item.replace("Ben gives", "She gives"))]
    found = leaks(spark, docs, [(7, item), (8, sums)])
    assert found == [(1, 7, False), (2, 7, False), (3, 7, True), (5, 8, False), (6, 7, False)]


def test_a_changed_first_word_does_not_hide_a_copy(spark):
    item = ("The dog sleeps in the old barn all day long with its friend from the farm. "
            "The cat looks for mice in the fields behind the house until night.")
    assert leaks(spark, [(1, item.replace("The cat", "A cat"))], [(7, item)]) == [(1, 7, False)]


def test_lists_and_capitals_are_no_copies_of_each_other(spark):
    series = "What comes next: 1, 2, 4, 8, 16, 32, 64, 128, 256, 512?"
    items = [(7, "THE OLD MAN WENT HOME AFTER THE LONG WAR WAS OVER"), (8, series), (9, "Anna Ben Carl Dora Emil Fritz Gustav Hans Ida")]
    docs = [(1, "PLEASE KEEP ALL DOORS SHUT WHEN THE LIFT IS NOT IN USE TODAY"), (2, "The yields were: 3, 9, 4, 7, 16, 30, 61, 12, 25, 51?"),
            (3, f"He asked. {series} Nobody knew."), (4, "the old man went home after the long war was over"), (5, "3 " * 4000),
            (6, "What comes next: 1, 2, 4, 8, 16, 32, 64, 128, 256, 513?"), (7, "Maria Nina Otto Paul Quinn Rosa Sven Tom Udo")]
    assert leaks(spark, docs, items) == [(3, 8, True), (4, 7, True)]


def test_short_questions_are_found_word_for_word_only(spark):
    items = [(7, "What is 3 + 0.5?"), (8, "Who wrote Faust?"), (9, " "), (9, "?"), (7, "What is the sum of all the first ten odd numbers?")]
    docs = [(1, "He asked:\n'what is  3 + 0.5?' and left"), (2, "What is 3 - 0.5?"), (3, "What is 3 + 5?"), (4, "who wrote Faust"),
            (5, "Who wrote Emma? Faust?"), (6, "Faust"), (7, "")]
    assert leaks(spark, docs, items) == [(1, 7, True), (4, 8, True)]


def test_equal_texts_have_equal_fingerprints(spark):
    found = {r["doc_id"]: r["fingerprint"] for r in
             add_fingerprints(spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "d e f"), (4, None), (5, "")],
                                                    "doc_id long, text string")).collect()}
    assert found[1] == found[2] != found[3] and found[4] == found[5]


def test_every_document_meets_the_next_one_in_many_runs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "RANGE_BYTES", 40)
    rows = [(i * 3 % 101, f"text {i}") for i in range(101)]

    def pairs(run):
        ids = run.column("doc_id")
        return pa.table({"doc_id": ids[:-1], "next": ids[1:]})

    found = neighbours.with_next(table(spark, rows), pairs, "doc_id long, next long").collect()
    assert sorted(map(tuple, found)) == [(i, (i - 1) % 101) for i in range(101)]


def test_unrelated_documents_are_not_copied_to_every_region(spark):
    draw = random.Random(5)
    rows = [(7, i, b"".join(x.to_bytes(8, "little") for x in sorted(draw.sample(range(1 << 62), 50)))) for i in range(60)]
    regions = spark.createDataFrame(rows, "region long, doc_id long, shingles binary")
    parted, links = _part_by_pivots(regions, 16, 80)
    assert parted.count() == parted.select("doc_id").distinct().count() == 60 - 16
    assert links.where("a != b").isEmpty()


def test_shingles_are_found_in_small_parts_of_a_batch(monkeypatch):
    texts = pa.array([None, "", "one two", *(f"Word{i} is followed by word{i * 7 % 11} and some more" for i in range(300)), "a\tb c d e f"])
    whole, seen, words = jaccard_join._shingles(texts, 4), [], jaccard_join.words
    monkeypatch.setattr(jaccard_join, "TEXT_BYTES", 1000)
    monkeypatch.setattr(jaccard_join, "words", lambda column, **kw: seen.append(pc.sum(pc.binary_length(column)).as_py()) or words(column, **kw))
    for a, b in zip(whole, jaccard_join.shingle_sets(texts, 4), strict=True):
        assert a.tolist() == b.tolist()
    assert len(seen) > 10 and max(seen) <= 1000
    assert [x.tolist() for x in jaccard_join.shingle_sets(texts[:0], 4)] == [[], [0]]
