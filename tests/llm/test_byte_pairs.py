"""Encoding in fragments against the tokenizer library on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from reelstore.llm.byte_pairs import Pieces, decoded_text, definition_of, token_ids


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts() -> list[str | None]:
    rng = random.Random(13)
    parts = ["Don't", "!'s", "''S", "<|endoftext|>", "<|endof", " ", "\x1c", "\x85", "é", "́", "ǅ", "İ", "Σς", "½", "१२", "日本語",
             "😀‍😀", "\x00", "\x7f", "1234", "qzxj", "->", "...", "ß", "a", "B", " ", " ", "\n", "\t", "≯", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(3000)]
    return [None, "", " \n ", "aaaaaaaaaaaaab" * 5000, "qx7é" * 20_000, "word " * 60_000, *texts, *texts[:5]]


def test_equal_to_the_library(spark, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    rows = list(enumerate(odd_texts()))
    docs = spark.createDataFrame(rows, "n int, text string").repartition(4)
    encoded = docs.select("n", token_ids(spark, F.col("text"), tokenizer).alias("ids"))
    found = {row.n: row for row in encoded.select("n", "ids", decoded_text(spark, F.col("ids"), tokenizer).alias("decoded")).collect()}
    for n, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[n].ids == ids, text
        assert found[n].decoded == library.decode(ids, skip_special_tokens=False)


def test_words_are_cut_where_no_token_spans(tokenizer):
    pieces = Pieces(definition_of(tokenizer))
    tokens = [token.removesuffix("</w>") for token in pieces.tokenizer.get_vocab(with_added_tokens=False)]
    pairs = {a + b for token in tokens for a, b in zip(token, token[1:], strict=False)}
    assert pieces.fragments.joined == pairs
    word = next(a + b for a in "qxzj" for b in "qxzj" if a + b not in pairs)
    assert len(pieces.fragments[word * 50]) == 4 * 100


def test_decoding_leaves_out_unknown_ids(spark, tokenizer):
    rows = spark.createDataFrame([([320, -1, 10**6, 49407],), ([],), (None,)], "ids array<int>")
    found = [row[0] for row in rows.select(decoded_text(spark, F.col("ids"), tokenizer)).collect()]
    assert found[0].endswith("</w> <|endoftext|>") and found[1:] == ["", ""]
