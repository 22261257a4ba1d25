"""Benchmark passages in documents; all words are made up for the test."""

import random

import numpy as np

from postlake.llm.decontamination import align, benchmark_leaks


def made_up_words(n):
    return ["".join(random.choices("abcdefghij", k=random.choice([2, 3, 5, 7, 9]))) for _ in range(n)]


def test_alignment_equals_brute_force_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = np.random.default_rng(1)
    for _ in range(60):
        item, text = rng.integers(0, 4, rng.integers(1, 7)), rng.integers(0, 4, rng.integers(0, 9))
        edits, start, end = align(item, text)
        runs = [distance(item, text[a:b]) for a in range(len(text) + 1) for b in range(a, len(text) + 1)]
        assert edits == min(runs) == distance(item, text[start:end])


def test_finds_exact_and_edited_passages_and_no_clean_text(spark):
    random.seed(3)
    items = [(i, " ".join(made_up_words(random.randint(14, 60)))) for i in range(60)]
    items += [(100, None), (101, ""), (102, "a few words"), (103, items[0][1])]
    docs, truth, edited = [], set(), set()
    for n in range(400):
        words = made_up_words(random.randint(0, 300))
        if n % 4 == 0:
            item, text = items[random.randrange(60)]
            passage = text.split()
            if n % 8 == 0:
                for _ in range(len(passage) // 10):
                    k = random.randrange(len(passage))
                    passage[k:k + 1] = random.choice([[], made_up_words(1), made_up_words(2)])
                edited.add(n)
            at = random.choice([0, len(words), random.randint(0, len(words))])
            words[at:at] = ["\n"] + [w.upper() + "," for w in passage]
            truth.add((n, item))
        docs.append((n, " ".join(words), "x"))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, items[5][1] + " é " + items[5][1], "x"), (None, items[7][1], "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    rows = benchmark_leaks(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(r.doc_id, r.item_id) for r in rows if r.doc_id is not None and r.doc_id < 1000 and r.item_id < 100}
    assert found <= truth
    missed = truth - found
    assert all(n in edited for n, _ in missed) and len(missed) <= 0.04 * len(edited)
    assert sorted((r.start, r.end, r.edits) for r in rows if r.doc_id == 1002) == [
        (0, len(items[5][1]), 0), (len(items[5][1]) + 3, 2 * len(items[5][1]) + 3, 0)]
    assert {r.item_id for r in rows if r.doc_id is None} == {7}
    twice = {n for n, i in found if i == 0}
    assert twice == {r.doc_id for r in rows if r.item_id == 103}


def test_short_items_count_word_for_word(spark):
    items = spark.createDataFrame([(1, "Red owl?"), (2, "six small boats sail past the pier"), (3, "...")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "a red OWL, red owl"), (2, "owl red"), (3, "red"), (4, "owl"), (5, "six small boats sail past the old pier"),
         (6, "é: six small boats sail past the pier!"), (7, None)], "doc_id long, text string")
    found = sorted(map(tuple, benchmark_leaks(docs, items).collect()))
    assert found == [(1, 1, 2, 9, 0), (1, 1, 11, 18, 0), (6, 2, 3, 37, 0)]


def test_blocks_of_items_find_the_same(spark, monkeypatch):
    random.seed(8)
    items = spark.createDataFrame([(i, " ".join(made_up_words(random.choice([3, 12, 40])))) for i in range(30)], "item_id long, text string")
    docs = items.selectExpr("item_id as doc_id", "concat('before it ', text, ' after') as text")
    whole = sorted(map(tuple, benchmark_leaks(docs, items).collect()))
    monkeypatch.setattr("postlake.llm.decontamination.BLOCK_ITEMS", 8)
    assert sorted(map(tuple, benchmark_leaks(docs, items).collect())) == whole and len(whole) >= 30


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(docs, items).count() == 0
    assert benchmark_leaks(docs.limit(0), spark.createDataFrame([(1, "a " * 20)], items.schema)).count() == 0
