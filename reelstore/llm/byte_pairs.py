"""Byte-pair encoding of whole texts and back, for vocabularies of words.

A token can only span two neighbouring bytes that stand side by side in some
token of the vocabulary.  Every other pair of bytes is a certain cut: no merge
ever crosses it, whatever surrounds it.  White space stands in no token, so a
text first falls into pieces at its white space; a piece's words, as the
tokenizer's own rules find them, are cut again at the pairs that no token holds.
The fragments are encoded each on its own and their ids put together, which gives
the ids of the whole text.  Fragments stay short even in text without any space,
and pieces that come back are looked up instead of encoded again.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.llm.expressions import corpus_table
from reelstore.session import ship_with_tasks

if TYPE_CHECKING:
    from tokenizers import Tokenizer

ship_with_tasks(__name__)

# Pieces and words a worker remembers, and the length of the longest.
REMEMBERED = 1_000_000
REMEMBERED_LENGTH = 64


def remember(known: dict, text: str | bytes, ids: bytes) -> bytes:
    if len(text) <= REMEMBERED_LENGTH:
        if len(known) >= REMEMBERED:
            known.clear()
        known[text] = ids
    return ids


class Fragments(dict):
    """Token ids (as bytes of 32-bit numbers) of words, which are encoded in fragments; one character stands for a byte."""

    def __init__(self, tokenizer: Tokenizer, model: dict):
        from tokenizers.models import BPE

        suffix = model["end_of_word_suffix"] or ""
        tokens = [token.removesuffix(suffix) for token in model["vocab"]]
        self.joined = {token[i : i + 2] for token in tokens for i in range(len(token) - 1)}
        self.word_end = tokenizer.model
        # Fragments before a word's last one end in no word end.
        self.inner = BPE(vocab=model["vocab"], merges=[tuple(pair) for pair in model["merges"]])

    def __missing__(self, word: str) -> bytes:
        ids, at = [], 0
        if not self.joined.issuperset(map(str.__add__, word, word[1:])):
            for i in range(1, len(word)):
                if word[i - 1 : i + 1] not in self.joined:  # no token holds this pair of bytes: a certain cut
                    ids += [token.id for token in self.inner.tokenize(word[at:i])]
                    at = i
        ids += [token.id for token in self.word_end.tokenize(word[at:])]
        return remember(self, word, struct.pack(f"<{len(ids)}i", *ids))


class Pieces(dict):
    """Token ids of pieces of text without white space."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        rules = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str("a b")
        if [word for word, _ in words] != ["a", "b"] or rules["decoder"]:
            raise ValueError("the tokenizer must drop white space and have no decoder")
        self.find_words = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.fragments = Fragments(self.tokenizer, rules["model"])
        self.special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.cut_special = re.compile("|".join(map(re.escape, self.special)) or "(?!)")

    def words(self, text: str) -> list[str]:
        """Normalized words of a text, by the tokenizer's own rules."""
        if text.isascii() and text.isprintable():  # bytes that stand for themselves
            return self.find_words(text.lower())
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.fragments.__getitem__, self.words(text)))

    def __missing__(self, piece: bytes) -> bytes:
        text, ids, at = piece.decode(), b"", 0
        for found in self.cut_special.finditer(text):  # special tokens are taken out before anything else
            ids += self.encode(text[at : found.start()]) + struct.pack("<i", self.special[found[0]])
            at = found.end()
        return remember(self, piece, ids + self.encode(text[at:]))


def worker_pieces(definition: str) -> Pieces:
    """This worker's pieces.  They are kept on the tokenizers module, which outlives a task, as loading is slow."""
    import tokenizers

    held = vars(tokenizers).setdefault("_pieces_in_use", {})
    key = zlib.crc32(definition.encode())
    if key not in held:
        held[key] = Pieces(definition)
    return held[key]


def definition_of(tokenizer: str) -> str:
    with open(tokenizer, encoding="utf-8") as file:
        return file.read()


def token_ids(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Ids of a whole text, as an array of integers; empty for NULL.

    ``tokenizer`` is a tokenizers JSON file of a byte-pair model that drops white
    space.  No special tokens are added; those written out in a text get their ids.
    """
    shared = spark.sparkContext.broadcast(definition_of(tokenizer))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pieces = worker_pieces(shared.value)
        # bytes.split() cuts at the ASCII white space and at nothing else.
        found = [b"".join(map(pieces.__getitem__, text.encode().split())) for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return encode(F.coalesce(text, F.lit("")))


def decoded_text(spark: SparkSession, ids: Column, tokenizer: str) -> Column:
    """The tokens of an array of ids joined by single spaces, special ones too; ids without a token are left out."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(definition_of(tokenizer))
    shared = spark.sparkContext.broadcast([model.id_to_token(i) for i in range(model.get_vocab_size())])

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        tokens = pa.array(shared.value)
        values = lists.flatten().to_numpy(zero_copy_only=False)
        known = (values >= 0) & (values < len(tokens))
        ends = np.concatenate([[0], np.cumsum(known)])[np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])]
        words = tokens.take(pa.array(values[known]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words), " ")

    return decode(ids)


def document_encodings(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every whole text of the corpus.

    The hashes are those of the ids in decimal, joined by spaces, and of the text
    decoded from them.  ``tokenizer_dir`` (default: environment variable
    ``TOKENIZER_DIR``) holds ``word_bpe_49k.json``.  NULL and empty texts have no ids.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = corpus_table(spark, root, "documents").select("doc_id", token_ids(spark, F.col("text"), tokenizer).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded_text(spark, F.col("ids"), tokenizer), 256).alias("decoded_sha256"))
