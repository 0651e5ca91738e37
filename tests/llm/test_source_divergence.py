"""Divergence of sources against plain sums over all terms; all texts are made up for the tests."""

import collections
import random
import re

import numpy as np

from claimwise.llm.source_divergence import smoothed_share, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, min_documents, top):
    """By brute force, with Python's whole numbers."""
    counts, documents = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= min_documents]
        groups = {s: c for (own, s), c in counts.items() if own == lang}
        whole = sum(groups.values(), collections.Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, usual = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for s in groups:
            pairs = [(-sum((p[s][t] - p[h][t]) ** 2 // (p[s][t] + p[h][t]) for t in kept), h) for h in groups if h != s]
            terms = [
                (-((p[s][t] - usual[t]) ** 2 // (p[s][t] + usual[t])), t) for t in kept if groups[s][t] and p[s][t] > usual[t]
            ]
            for part, values in (("pair", pairs), ("term", terms)):
                ranked = sorted(values, key=lambda x: (x[0], x[1].encode()))[: top if part == "term" else None]
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_equals_brute_force_in_one_block_or_many(spark):
    rng = random.Random(8)
    words = ["Straße", "ÉTÉ", "É", "under_score", "it's", "漢字", "a1b", "THE", "the", "tHe"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [
        (" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "Z", None, ""]))
        for _ in range(400)
    ]
    rows += [(None, "en", "silent"), ("", "xx", "one"), ("rare", "xx", "two"), ("only one source", "yy", "a"), ("long " * 300_000, "en", "a")]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, term int, n string")
    want = expected(rows, 5, 4)
    for entries in (250_000, 7):
        found = source_divergence(frame, min_documents=5, top=4, block_entries=entries)
        got = [tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert source_divergence(frame.limit(0)).count() == 0


def test_shares_are_exact_for_counts_whose_product_would_overflow():
    count, total, terms = 3 * 10**14 + 7, 10**15 + 3, 10**9
    assert smoothed_share(np.array([count]), total, terms)[0] == 1 + 10**9 * (count + 2) // (total + 2 * terms)
