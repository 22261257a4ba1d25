"""License scan, source divergence and spelling variants against brute force (all texts are made up)."""

import random
import re
from collections import Counter, defaultdict

from postlake.llm.license_scan import scan_licenses
from postlake.llm.source_divergence import source_divergences
from postlake.llm.spelling_variants import near_pairs, planted, spelling_variants

LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
         "granted, provided that the above copyright notice and this permission notice appear in all copies")


def test_license_phrases_and_edited_notices(spark):
    edited = GRANT.replace("any purpose", "any good purpose").replace("hereby ", "")
    rows = [(1, "MIT  License; the apache-license\nand mit license"), (2, None), (3, ""), (4, "general public"),
            (5, "GNU General Public Licensé"), (6, "é " * 30 + edited), (7, GRANT[:60]), (None, "MIT License"), (1, "mit license"),
            (8, "x " * 200_000 + "Apache License")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, row int, id string")
    found = scan_licenses(docs)
    assert found.count() == len(rows)
    by_words = {(r.doc_id, r.n_words): r for r in found.collect()}
    first = by_words[1, 8]
    assert (first.n_base, first.first_word, first.last_word, first.base_labels, first.labels) == (3, 0, 6, "apache,mit", "apache,mit")
    assert (by_words[None, 2].n_base, by_words[1, 2].n_base, by_words[8, 200_002].first_word) == (1, 1, 200_000)
    assert all(by_words[key].labels == "" and by_words[key].first_word is None for key in ((2, 0), (3, 0), (4, 2), (5, 4)))
    isc = next(r for r in by_words.values() if r.doc_id == 6)
    assert (isc.base_labels, isc.labels) == ("", "isc") and isc.score > 0.75
    assert next(r for r in by_words.values() if r.doc_id == 7).labels == ""
    assert scan_licenses(docs.limit(0)).count() == 0


def brute_divergences(rows, least=3, top=200):
    docs, counts, groups = defaultdict(set), Counter(), set()
    for i, (lang, source, text) in enumerate(rows):
        groups.add((lang or "", source or ""))
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""):
            docs[lang or "", term.translate(LOWER)].add(i)
            counts[lang or "", source or "", term.translate(LOWER)] += 1
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (of, t), seen in docs.items() if of == lang and len(seen) >= least]
        sources = [g[1] for g in groups if g[0] == lang]

        def shares(chosen):
            n = {t: sum(counts[lang, s, t] for s in chosen) for t in kept}
            return {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}

        far, whole = lambda p, q: (p - q) ** 2 // q, shares(sources)
        for s in sources:
            p = shares([s])
            pairs = [(o, sum(far(p[t], shares([o])[t]) for t in kept)) for o in sources if o != s]
            terms = [(t, far(p[t], whole[t])) for t in kept if counts[lang, s, t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:top if part == "term" else None]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def test_divergences_equal_brute_force(spark):
    random.seed(2)
    words = ["Él", "the", "THE", "zug", "a1b", "ñu", "x", "𐐀b"]
    rows = [(random.choice(["en", "es", None]), random.choice("ab") + "é", " ".join(random.choices(words, k=random.randrange(9))))
            for _ in range(60)]
    rows += [("fr", "a", "seul"), ("fr", None, None), ("de", "a", ""), ("en", "empty", "?!\x00")] + [("en", "a", "long " * 50_000)] * 3
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, n int")
    found = source_divergences(docs)
    assert {tuple(r) for r in found.collect()} == brute_divergences(rows)
    assert source_divergences(docs.limit(0)).count() == 0


def edits(word, letters):
    places = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in places} | {word[:i] + c + word[i:] for i in places for c in letters}
            | {word[:i] + c + word[i + 1:] for i in places[:-1] for c in letters}) - {word}


def test_trie_finds_every_near_word():
    random.seed(3)
    words = {"".join(random.choices("eaz", k=random.randrange(6, 9))) for _ in range(600)}
    trie = planted((word, 1) for word in words)
    found = sorted((word, other) for word, other, _ in near_pairs(trie, trie))
    assert found == sorted((word, other) for word in words for other in edits(word, "eaz") & words)


def test_variants_follow_chains_to_their_root(spark):
    counts = {"Harbour": 250, "harbor": 50, "harbbor": 10, "harbbr": 2, "garden": 25, "gardän": 5, "gardÄn": 5, "window": 5, "short": 99}
    texts = [(None, 1), ("", 1)] + [(f"{w}, " * n, 1) for w, n in counts.items()]
    docs = spark.createDataFrame(texts, "text string, word int")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {
        "harbour": (None, "harbour", 250, 1, None), "harbor": ("harbour", "harbour", 50, 2, 250),
        "harbbor": ("harbor", "harbour", 10, 1, 50), "garden": (None, "garden", 25, 2, None),
        "gardän": ("garden", "garden", 5, 2, 25), "gardÄn": ("garden", "garden", 5, 2, 25), "window": (None, "window", 5, 0, None)}
    assert spelling_variants(docs.limit(0)).count() == 0
