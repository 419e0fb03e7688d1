"""Operators with an exact result, against plain Python on odd rows and on an empty table."""

from __future__ import annotations

import os
import random
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from brute_texts import SCHEMA, WORD, lower, odd_documents, sentence

from reelstore.llm import (
    decontamination,
    hashing,
    near_duplicates,
    personal_data,
    repeated_passages,
    source_mixing,
    text_outliers,
    token_files,
    url_rules,
)

ROWS = odd_documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_phrases(spark, docs, empty, monkeypatch):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    base = ROWS[0][1].split()
    items = [(1, " ".join(base[10:40])), (2, "ONE, two"), (3, None), (None, " ".join(base[60:75])), (1, " ".join(base[10:40])),
             (10, "..."), (11, " ".join(base[30:45]))]
    phrases: dict = {}
    for name, text in items:
        w = word.findall(lower(text))
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            phrases.setdefault(tuple(w[i : i + 10]), set()).add(name)
    want = Counter()
    for row in ROWS:
        w, hit, names = word.findall(lower(row[1])), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(w) - size + 1):
                if (found := phrases.get(tuple(w[i : i + size]))) is not None:
                    hit |= set(range(i, i + size))
                    names |= {str(n) for n in found if n is not None}
        want[row[0], len(w), len(hit), tuple(sorted(names))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (2_000_000, 20):  # in one pass, and in several
        monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_WORDS", block_words)
        found = decontamination.find_benchmark_text(docs, benchmark).collect()
        assert Counter((r.doc.doc_id, r.n_words, sum(s.end_word - s.first_word for s in r.spans), tuple(r["items"]))
                       for r in found) == want
    assert decontamination.find_benchmark_text(empty, benchmark).count() == 0
    assert decontamination.find_benchmark_text(docs, benchmark.limit(0)).filter("size(spans) > 0").count() == 0


def test_near_duplicate_groups(docs, empty):
    def shingles(text):
        w = WORD.findall(lower(text))
        size = min(5, len(w))
        return frozenset(tuple(w[i : i + size]) for i in range(len(w) - size + 1)) if w else frozenset()

    sets = [shingles(r[1]) for r in ROWS]
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least: dict = {}
    for g, row in zip(group, ROWS, strict=True):
        least[g] = min((x for x in (least.get(g), row[0]) if x is not None), default=None)
    want = Counter((r[0], len(s), least[g]) for r, s, g in zip(ROWS, sets, group, strict=True))
    found = near_duplicates.group_similar_texts(docs).collect()
    assert Counter((r.id, r.n_shingles, r.component_id) for r in found) == want
    kept = near_duplicates.drop_similar_texts(docs)
    assert kept.columns == docs.columns
    assert sum(WORD.search(r.text or "") is not None for r in kept.collect()) == len({g for g, s in zip(group, sets, strict=True) if s})
    assert near_duplicates.group_similar_texts(empty).count() == 0


def test_near_duplicates_among_texts_from_shared_lines(spark, monkeypatch):
    rng = random.Random(5)
    pool = [sentence(rng, 12) for _ in range(100)]
    texts = ["\n".join(pool[i] for i in sorted(rng.sample(range(100), 72))) for _ in range(600)]
    for text in texts[:60]:  # edited copies
        words = text.split()
        for at in rng.sample(range(len(words)), len(words) // 54):
            words[at] = "edited"
        texts.append(" ".join(words))
    base = sentence(rng, 300).split()
    for n in range(60):  # a family of copies, some of them far from the original
        edits = set(rng.sample(range(300), n // 6))
        texts.append(" ".join(f"{w}{n}" if i in edits else w for i, w in enumerate(base)))
    sets = []
    for text in texts:
        w = text.split()
        sets.append({hash(tuple(w[i : i + 5])) for i in range(len(w) - 4)})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "SMALL_BAND", 8)  # so that many bands need centres
    found = {r.id: r.component_id for r in near_duplicates.group_similar_texts(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_pairs_follow_the_size_of_a_family(spark, monkeypatch):
    """Made-up copies of one text that lack some words, many too far from it: each is compared with few others."""
    rng, pairs = random.Random(7), []
    base = sentence(rng, 150).split()
    texts = [" ".join(w for w in base if rng.random() >= n % 8 / 100) for n in range(800)]
    compare = near_duplicates.compared

    def counted(candidates, sets):
        pairs.append(candidates.count())
        return compare(candidates, sets)

    monkeypatch.setattr(near_duplicates, "compared", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.group_similar_texts(docs).count() == len(texts)
    assert sum(pairs) < 40 * len(texts)


def test_texts_are_sifted_where_they_are_read(spark):
    rows = spark.createDataFrame([(i if i % 7 else None, f"text {i}") for i in range(5000)] + [(1, None)], "id long, text string")
    places = rows.filter("id IS NULL OR id % 10 = 1").select("id", F.xxhash64("text").alias("text_hash"))
    listed = near_duplicates.sifted(rows, places).filter("listed")
    assert near_duplicates.at_places(listed, places).count() == places.count()
    assert listed.count() < places.count() + 400


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = [tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in ROWS]
    token_files.write_token_files(docs, path, f"{tmp_path}/tokens")
    found = token_files.read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(
        (row[0], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for row, x in zip(ROWS, ids, strict=True))
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    token_files.write_token_files(empty, path, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_texts_are_encoded_as_a_whole_in_bounded_memory(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    rng = random.Random(3)
    # Made up for the test: parts whose order changes where a tokenizer cuts.
    parts = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "a", "Word", "é", "×", "ß", "я", "日本", "\u0301", "😀", "7", "٣",
             ".", ",", "...", "!?", "'s", "'", "(", "\u0120", "<|endoftext|>", "_", "\u200b"]
    texts = ["".join(rng.choice(parts[: rng.choice([20, 29, 32])]) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    want = [found.ids + [2] for found in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    monkeypatch.setattr(token_files, "REMEMBERED_PIECES", 1500)
    for at in range(0, len(texts), 250):
        assert [x.tolist() for x in encoder.encode(pa.array(texts)[at : at + 250])] == want[at : at + 250]
        assert isinstance(encoder.known, pa.Array) and len(encoder.known) <= 1500
    assert [x.tolist() for x in encoder.encode(pa.array(["", ""]))] == [[2], [2]]
    assert encoder.encode(pa.array(["x"]))[0].tolist()[1:] == [2]


def test_pairs_are_replaced_until_none_is_frequent():
    rng = random.Random(8)
    words = [[rng.randrange(40) for _ in range(rng.randint(2, 5))] for _ in range(60)]
    texts = [[t for _ in range(rng.randint(0, 80)) for t in rng.choice(words)] + [2] for _ in range(100)] + [[7] * 301 + [2], [2]]
    shard = token_files.Shard(token_files.compress([np.array(t, "<u4") for t in texts], 65_530))
    assert shard.lengths.max() == 16 and len(shard.lengths) > 1 << 16  # symbols of more than 16 bits
    assert [shard.document(i).tolist() for i in range(len(texts))] == texts
    left = Counter()
    for start, end in zip([0, *shard.ends[:-1]], shard.ends, strict=True):
        symbols = shard.symbols[start : end - 1].tolist()
        left.update(pair for pair in zip(symbols[:-1], symbols[1:], strict=True) if pair[0] != pair[1])
    assert max(left.values()) < token_files.MIN_COUNT


def test_personal_data_spans(spark, empty):
    # Made up for the test: none of these belongs to anyone.
    texts = {"write to a.b@c.example.com or x@y": ["email:9:26"], "é 10.0.0.255, 1.2.3.256": ["ip:2:12"],
             "card 4111 1111 1111 1111 ok, 4111111111111112": ["card:5:24"], "+1 (212) 555-0100.": ["phone:0:17"],
             "to GB82 WEST 1234 5698 7654 32": ["iban:3:30"], "DE89370400440532013000 Bitte": ["iban:0:22"], "DE89 3704 0044 0532 0130 00 BIC X": ["iban:0:27"],
             "GB82WEST12345698765432 2024": ["iban:0:22"], "call 212-555-0100": ["local_phone:5:17"],
             "call 212-555-0100 or 212-555-0101": ["local_phone:5:17", "local_phone:21:33"],
             "part 212-555-0100": [], "a" * 50_000: [], "": [], None: [], "a@b.cc" * 3: None}
    rows = [(i, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r.s for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
             .select("doc_id", personal_data.joined_spans(F.col("spans")).alias("s")).collect()}
    for i, text in rows:
        if texts[text] is not None:
            assert found[i] == ",".join(texts[text]), text
    assert personal_data.find_personal_data(empty).count() == 0


def test_url_rules(spark):
    urls = {None: (None, "allow"), "": (None, "allow"), "no scheme.com/en/": (None, "allow"), "http://a.com": (None, "allow"),
            "http://A.COM/x": ("com/", "allow"), "x://m.example.com/en/1?q": ("example.com/en/", "block"),
            "x://www.example.com/en/#f": ("www.example.com/en/", "allow"), "x://a.www.example.com/en/": ("www.example.com/en/", "allow"),
            "x://notexample.com/en/": ("com/", "allow"), "x://b.net/es/": ("net/es/", "block"), "x://net/fr/a": ("net/fr/", "block"),
            "x://b.net/en/": (None, "allow"), "x://..com/a": ("com/", "allow")}
    rules = spark.createDataFrame(url_rules.LANGUAGE_SECTION_RULES, "action string, host string, path string")
    pages = spark.createDataFrame([(u, "z") for u in urls] * 2, "url string, key string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls)
    assert {r.page.url: (r.rule, r.verdict) for r in found} == urls
    assert url_rules.judge_urls(pages, rules.limit(0), default="block").filter("verdict = 'block'").count() == len(found)


def test_text_statistics(docs, empty):
    def counts(text):
        w, lines, seen, text = WORD.findall(text or ""), 0, set(), text or ""
        for line in text.split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        return len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), lines, len(repeated)

    found = text_outliers.judge_texts(docs).collect()
    assert Counter((r.doc.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == Counter(
        (row[0], *counts(row[1])) for row in ROWS)
    assert text_outliers.judge_texts(empty).count() == 0


def test_repeated_passages(docs, empty):
    found = repeated_passages.delete_repeated_passages(docs).collect()
    assert len(found) == len(ROWS)
    base, lines = ROWS[0][1], Counter(line for r in {(r.doc.doc_id, r.kept_text) for r in found} for line in (r[1] or "").split("\n"))
    assert lines[base] == 1
    assert all(r.kept_text == r.doc.text for r in found if r.deleted is None)
    untouched = {line for r in ROWS for line in (r[1] or "").split("\n") if len(line.split()) >= 50}
    assert untouched <= set(lines)
    assert repeated_passages.delete_repeated_passages(empty).count() == 0


def test_deleted_lines_equal_a_search_of_all_runs(spark):
    """Every line of every run of at least six words that stands in full somewhere before is deleted, no other."""
    rng = random.Random(11)
    pool = [sentence(rng, rng.randint(1, 4), "abc") for _ in range(12)]
    texts = {i: "\n".join(rng.choices([*pool, "", " "], k=rng.randint(0, 14))) for i in range(60)}
    texts |= {60: "\n".join(["same two"] * 12), 61: None, 62: "\n".join(pool), 63: "\n\n".join(pool)}
    seen: dict[tuple, list] = {}
    want: dict[int, set] = {}
    for doc_id, text in texts.items():
        lines = [(i, line) for i, line in enumerate((text or "").split("\n")) if line]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[a:b])
                if sum(len(line.split()) for line in run) >= 6:
                    if any(other != doc_id or end <= a for other, end in seen.setdefault(run, [])):
                        want.setdefault(doc_id, set()).update(range(lines[a][0], lines[b - 1][0] + 1))
                    seen[run].append((doc_id, b))
    found = repeated_passages.find_repeated_passages(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5), min_words=6).collect()
    assert len(want) > 20
    assert {r.id: {i for d in r.deleted for i in range(d.first_line, d.end_line)} for r in found} == want


def test_long_lines_are_compared_whole(monkeypatch):
    start = sentence(random.Random(4), 100)
    texts = [f"{start} one end\nshort", f"{start} other end\nshort"]
    whole = [hashing.words_of(t.encode(), repeated_passages.NEW_LINE) for t in texts]
    monkeypatch.setattr(hashing, "BLOCK_BYTES", len(start) // 3)
    for text, want in zip(texts, whole, strict=True):
        assert all(map(np.array_equal, hashing.words_of(text.encode(), repeated_passages.NEW_LINE), want))
    first, second = (set(repeated_passages.selected_lines(t, 20)["content"]) for t in texts)
    assert first and second and not first & second


def test_source_weights(spark, docs, empty):
    rows = [(i, f"w{i} " * 10, "big" if i % 10 else "small") for i in range(20_000)]
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=3.0)
    by = {r.source: r for r in mixed.groupBy("doc.source").agg(F.sum("words").alias("w"), F.first("weight").alias("weight"),
                                                               F.countDistinct("doc.doc_id").alias("docs")).collect()}
    words = by["big"].w + by["small"].w
    assert by["big"].docs == 18_000 and by["small"].docs == 2_000  # every document is used
    assert by["small"].w == pytest.approx(3 * 20_000, rel=0.01)
    assert all(r.w / words == pytest.approx(r.weight, rel=0.01) for r in by.values())
    assert source_mixing.mix_sources(docs).select("doc.doc_id", "doc.text").distinct().count() == len({r[:2] for r in ROWS})
    assert source_mixing.mix_sources(empty).count() == 0
