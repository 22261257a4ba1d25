"""Near duplicates against a brute-force comparison of all pairs (texts are made up for the test)."""

import random

from postlake.llm import near_duplicates as module
from postlake.llm.near_duplicates import BANDS, near_duplicates


def shingle_set(text):
    words = (text or "").lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows, threshold):
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            shared = len(sets[a] & sets[b])
            if sets[a] and sets[b] and shared >= threshold * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_rows():
    random.seed(5)
    word = lambda: "".join(random.choices("abcdefgh", k=4))
    rows, families = [], [[word() for _ in range(160)] for _ in range(6)]
    for n in range(150):
        text = list(families[n % 6])
        for _ in range(random.choice([0, 0, 1, 2, 4, 9])):
            text[random.randrange(len(text))] = word()
        rows.append((n, " ".join(text)))
    odd = ["", None, "one", "One", "one two three", "one  two\tthree", "x " * 40, "x " * 90, "é è ç", "a" * 70000]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


def test_components_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, id string, a int")
    for threshold in (0.85, 0.8):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, threshold).collect()}
        assert found == brute_force(rows, threshold)


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (1, "A b c d e f"), (4, None)]
    found = sorted((r.doc_id or -1, r.component_id or -1, r.kept)
                   for r in near_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert found == [(-1, -1, True), (1, 1, True), (3, 1, False), (3, 1, False), (4, 4, True)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    few_words = spark.createDataFrame([(1, "two words"), (2, None)], schema).coalesce(1)
    assert sorted((r.doc_id, r.n_shingles) for r in near_duplicates(few_words).collect()) == [(1, 1), (2, 0)]


def test_family_below_the_threshold_makes_no_row_per_pair(spark, monkeypatch):
    random.seed(8)
    family = [f"w{i}" for i in range(200)]
    rows = []
    for n in range(150):
        text = list(family)
        for at in random.sample(range(200), 4):  # two such texts are about 0.68 alike
            text[at] = f"v{n}x{at}"
        rows.append((n, " ".join(text)))
    counts = []

    def counted(df, name):
        table = written(df, name)
        counts.append(table.count())
        return table

    written = module.written
    monkeypatch.setattr(module, "written", counted)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 0.75).collect()}
    assert found == brute_force(rows, 0.75)
    assert max(counts) <= BANDS * len(rows)
