"""Divergence of sources against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from reelstore.llm import source_divergence as divergence
from reelstore.llm.source_divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = "text string, lang string, source string, count long, prefix string"


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def brute(rows: list[tuple], top: int) -> set[tuple]:
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        found = [lower(term) for term in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    kept = {lang: [t for t, n in counts.items() if n >= 3] for lang, counts in docs.items()}

    def shares(counts: Counter, terms: list[str]) -> dict[str, int]:
        total = sum(counts[t] for t in terms) + len(terms)
        return {t: 1 + 1_000_000_000 * (counts[t] + 1) // total for t in terms}

    p = {group: shares(counts, kept[group[0]]) for group, counts in uses.items()}
    result = set()
    for (lang, source), own in p.items():
        whole = shares(sum((c for (name, _), c in uses.items() if name == lang), Counter()), kept[lang])
        pairs = [(other, sum((own[t] - q[t]) ** 2 // q[t] for t in own)) for (name, other), q in p.items()
                 if name == lang and other != source]
        terms = [(t, (own[t] - whole[t]) ** 2 // whole[t]) for t in own if uses[lang, source][t] and own[t] > whole[t]]
        for part, values, limit in (("pair", pairs, len(pairs)), ("term", terms, top)):
            ranked = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:limit]
            result |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return result


def test_equal_to_plain_counting(spark):
    rng = random.Random(5)
    stems = ["a", "the", "tree", "treetop", "treetops", "é", "ünïcödé", "straße", "internationalisation", "x" * 70, "日本語" * 12]
    words = stems + [stem + end for stem in stems for end in ("s", "ing", "ß")]
    rows = []
    for i in range(400):
        some = rng.choices(words, k=rng.randrange(0, 12)) + [f"only{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{i}"]
        text = "".join(w.upper() + " " if rng.random() < 0.1 and w.isascii() else w + rng.choice([" ", ", ", "7", "\n"]) for w in some)
        rows.append((rng.choice([text, text, text, None, ""]), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "é", None, "c"]), 1, "x"))
    rows += [("one two", "rare", "a", 1, "x"), (None, "rare", "b", 1, "x"), ("word " * 50_000, "en", "a", 1, "x")] + [rows[0]] * 3
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(6), top_terms=5).collect()
    assert {tuple(row) for row in found} == brute(rows, 5)
    assert len(found) == len({tuple(row) for row in found})


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_reach_python_in_parts(spark, monkeypatch):
    """A task gets about as much text at a time as it counts together."""
    seen, staged = {}, divergence.staged
    monkeypatch.setattr(divergence, "staged", lambda df, label, *limit: seen.update({label: limit}) or staged(df, label, *limit))
    source_divergence(spark.createDataFrame([("one two", "en", "a")] * 3, "text string, lang string, source string"))
    assert seen["prefix-counts"] == (divergence.PART_BYTES,)
