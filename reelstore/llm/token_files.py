"""Token ids of a corpus in compressed binary shards that can be read from any document.

Documents are written in ascending id order.  Each shard is compressed by
Re-Pair: frequent pairs of neighbouring ids are replaced by new symbols, round
after round until no pair is frequent, and the shard stores the rule of each symbol and the number of ids
it stands for.  No pair crosses the end of a document, so a document's symbols
can be expanded without reading those before it.

A shard is one row of a Parquet dataset (written and committed by Spark, on any
file system) with these columns:

* ``partition, part`` -- the shard's place in the order
* ``doc_ids, n_ids, n_symbols`` -- per document: its id, number of token ids and of symbols
* ``symbols`` -- the documents' symbols of ``width`` bits: the lower 16 as little-endian numbers, then a plane of each higher bit
* ``terminals`` -- symbols below this are token ids
* ``rules`` -- for each further symbol the two it stands for, unsigned 32-bit
* ``lengths`` -- and the number of token ids it expands to, unsigned 32-bit
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstore.llm.expressions import corpus_table
from reelstore.session import scratch_path, ship_with_tasks

ship_with_tasks(__name__)

# Compressing a shard takes about 100 bytes of memory for each of its ids.
SHARD_IDS = 2_000_000
END_ID = 2
HASH_BITS = 18
# A pair must occur this often in a shard to get a symbol, which costs 12 bytes.
MIN_COUNT = 16
# Distinct pieces of text whose ids a worker remembers.
REMEMBERED_PIECES = 1_000_000
# How byte-level vocabularies write a space.
BYTE_LEVEL_SPACE = "\u0120"
# Bytes of text that are encoded together, about as many as give a shard.
BLOCK_BYTES = 1 << 22
# Tables over bytes: white space, closing punctuation, and first bytes of characters that are surely no white space.
GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
CLOSING = np.isin(np.arange(256), list(b".,;:!?"))
SOLID = ~GAP & ~np.isin(np.arange(256), [*range(0x80, 0xC3), 0xE1, 0xE2, 0xE3])


def last_characters() -> np.ndarray:
    """By the last two bytes read: 0 if the character they end may be white space, 2 if it is a letter or digit, else 1."""
    kinds = np.ones((256, 256), np.uint8)
    kinds[:, GAP] = 0
    for code in range(0x10000):
        char = chr(code)
        if code < 0x80 and char.isalnum():
            kinds[:, code] = 2
        elif 0x80 <= code and char.isspace():
            kinds[tuple(char.encode()[-2:])] = 0
        elif 0x80 <= code < 0x800 and char.isalpha():
            kinds[tuple(char.encode())] = 2
    return kinds.ravel()


LAST_CHARACTERS = last_characters()


def piece_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 ``data`` where a piece begins; the texts in it begin at ``starts``.

    Texts are cut only where a byte-level tokenizer does too: before white space, before its last
    character if a word follows, after that character unless it is a space, and before closing punctuation.
    """
    last = np.zeros(len(data), np.uint16)
    last[1:] = data[:-1]
    last[2:] |= data[:-2].astype(np.uint16) << np.uint16(8)
    before, gap, solid = LAST_CHARACTERS[last], GAP[data], SOLID[data]
    cut = gap & (before > 0) | CLOSING[data] & (before == 2)
    solid[starts] = False
    cut[1:-1] |= gap[:-2] & gap[1:-1] & solid[2:]
    cut[starts] = True
    cut[1:] |= cut[:-1] & gap[:-1] & (data[:-1] != 32) & solid[1:]
    return cut


def places_of(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each of ``firsts`` on, as many as ``counts`` says, one after the other."""
    return np.repeat(firsts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


class Encoder:
    """Encodes texts with a ``tokenizers`` file, remembering the ids of pieces met before.

    ``counts`` holds the number of ids of each known piece and ``ids`` all of them in turn,
    in much less memory than a dictionary of the pieces would take.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # ids of tokens that begin with a space
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(BYTE_LEVEL_SPACE)]] = True
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode new pieces and remember their ids; returns the order in which they became known.

        Words after a space are encoded in one text, which saves a third of the time: their
        first tokens are those that begin with a space.
        """
        words = pc.match_substring_regex(pieces, r"^ [\pL\pN\pP\pS]+$")
        known, counts, ids = [self.known], [self.counts], [self.ids]
        for some, joined in ((pieces.filter(words), True), (pieces.filter(pc.invert(words)), False)):
            for at in range(0, len(some), 10_000):
                part = some[at : at + 10_000]
                found = self.encoded_together(part) if joined else None
                found = found or self.encoded_apart(part)
                known.append(part)
                counts.append(found[0])
                ids.append(found[1])
        self.known, self.counts, self.ids = pa.concat_arrays(known), np.concatenate(counts), np.concatenate(ids)
        return np.argsort(~words.to_numpy(zero_copy_only=False), kind="stable")

    def encoded_together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray] | None:
        """Number of ids of each word and the ids; None if the tokens do not tell where words begin."""
        found = self.tokenizer.encode_batch_fast(["".join(words.to_pylist())], add_special_tokens=False)
        ids = np.array(found[0].ids, np.uint32)
        starts = np.flatnonzero(self.spaced[ids])
        return (np.diff(starts, append=len(ids)), ids) if len(starts) == len(words) and starts[0] == 0 else None

    def encoded_apart(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [found.ids for found in self.tokenizer.encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)]
        return np.array([len(x) for x in ids]), np.array(list(chain.from_iterable(ids)), np.uint32)

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts in parts that can be encoded apart, and the number of parts up to the end of each text.

        A text that holds a special token, which the tokenizer cuts out first, is one part.
        """
        edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
        edges = edges - edges[0]
        cut = piece_starts(data, edges[:-1][edges[:-1] < len(data)])
        for token in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, token)):
                cut[edges[i] + 1 : edges[i + 1]] = False
        starts = np.append(np.flatnonzero(cut), len(data)).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        return parts, np.searchsorted(starts, edges[1:])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text (none is NULL), the end id last."""
        pieces, ends = self.pieces(texts)
        coded = pieces.dictionary_encode()
        places = self.places(coded.dictionary)
        if len(self.known) + np.count_nonzero(places < 0) > REMEMBERED_PIECES:
            self.forget()
            places[:] = -1
        new, before = np.flatnonzero(places < 0), len(self.known)
        if len(new):
            places[new[self.learn(coded.dictionary.take(pa.array(new)))]] = before + np.arange(len(new))
        used = places[coded.indices.to_numpy()]
        counts = self.counts[used]
        ids = self.ids[places_of((np.cumsum(self.counts) - self.counts)[used], counts)]
        ends = np.append(0, np.cumsum(counts))[ends]
        return np.split(np.insert(ids, ends, END_ID), ends[:-1] + np.arange(1, len(ends)))

    def places(self, pieces: pa.Array) -> np.ndarray:
        """Place of each distinct piece among the known ones, -1 if it is new."""
        places = np.full(len(pieces), -1, np.int64)
        found = pc.index_in(self.known, pieces).fill_null(-1).to_numpy()
        met = np.flatnonzero(found >= 0)
        places[found[met]] = met
        return places


def worker_encoder(definition: str) -> Encoder:
    """This worker's encoder.  It is kept on the tokenizers module, which outlives a task, as loading it is slow."""
    import tokenizers

    # Spark runs a task on every core, so threads of the library's own would only wait for each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoders = vars(tokenizers).setdefault("_encoders_in_use", {})
    key = zlib.crc32(definition.encode())
    if key not in encoders:
        encoders[key] = Encoder(definition)
    return encoders[key]


def slots_of(pairs: np.ndarray) -> np.ndarray:
    slots = pairs * np.uint64(0x9E3779B97F4A7C15)
    slots >>= np.uint64(64 - HASH_BITS)
    return slots.astype(np.int32)


def replace_pairs(symbols: np.ndarray, ends: np.ndarray, live: np.ndarray,
                  next_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One round: ``symbols, ends, live, rules`` after giving frequent pairs a symbol each.

    ``ends`` marks the last symbol of each document, which is never part of a pair.
    ``live`` marks the first symbols of the pairs to count: a pair that was rare can
    only become rarer, so after the first round these are the frequent pairs that
    are left and the pairs with a new symbol.  Where frequent pairs overlap, the
    most frequent is replaced.  No rule is left when no pair is frequent.
    """
    places = np.flatnonzero(live)
    pairs = symbols[places].astype(np.uint64) << np.uint64(32) | symbols[places + 1]
    # In a run of one symbol every other pair counts, from the left, as the others overlap it.
    apart = np.ones(len(places), bool)
    equal = np.flatnonzero(symbols[places] == symbols[places + 1])
    order = np.arange(len(equal))
    run = np.diff(places[equal], prepend=-2) != 1
    apart[equal] = (order - np.maximum.accumulate(np.where(run, order, 0))) % 2 == 0
    found = pairs[apart]
    found.sort()
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
    counts = np.diff(np.append(first, len(found)))
    found, counts = found[first[counts >= MIN_COUNT]], counts[counts >= MIN_COUNT]
    if not len(found):
        return symbols, ends, np.zeros(len(symbols), bool), np.zeros((0, 2), np.uint32)
    found = found[np.argsort(-counts, kind="stable")]
    # A pair's rank is found by its hash.  Of frequent pairs with one hash the most frequent is replaced now.
    table = np.full(1 << HASH_BITS, -1, np.int32)
    table[slots_of(found)[::-1]] = np.arange(len(found))[::-1]
    rank = table[slots_of(pairs)]
    near = np.flatnonzero(rank >= 0)
    live = np.zeros(len(symbols), bool)
    live[places[near]] = True

    near = near[apart[near] & (found[rank[near]] == pairs[near])]
    places, mine = places[near], rank[near]
    ranks = np.full(len(symbols) + 2, len(found), np.int32)  # of the pair at each place, shifted by one
    ranks[places + 1] = mine
    best = (mine < ranks[places]) & (mine < ranks[places + 2])
    places, mine = places[best], mine[best]
    # The most frequent pair is replaced everywhere; others wait if too few of them are best now.
    chosen = np.bincount(mine, minlength=len(found)) >= MIN_COUNT
    places, mine = places[chosen[mine]], mine[chosen[mine]]
    replaced, keep, new = symbols.copy(), np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
    replaced[places] = (next_symbol + np.cumsum(chosen) - 1)[mine]
    keep[places + 1] = False
    new[places] = True
    symbols, ends, live, new = replaced[keep], ends[keep], live[keep], new[keep]
    live |= new
    live[:-1] |= new[1:]
    live &= ~ends
    live[:-1] &= ~ends[1:]
    found = found[chosen]
    return symbols, ends, live, np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)


def packed(symbols: np.ndarray, width: int) -> bytes:
    """Symbols of ``width`` bits: the lower 16 of each, then one plane for each higher bit."""
    planes = [np.packbits((symbols >> np.uint32(bit) & np.uint32(1)).astype(bool)).tobytes() for bit in range(16, width)]
    return b"".join([symbols.astype("<u2").tobytes(), *planes])


def unpacked(data: bytes, count: int, width: int) -> np.ndarray:
    symbols, size = np.frombuffer(data, "<u2", count).astype(np.uint32), (count + 7) // 8
    for bit in range(16, width):
        plane = np.frombuffer(data, np.uint8, size, 2 * count + (bit - 16) * size)
        symbols |= np.unpackbits(plane, count=count).astype(np.uint32) << np.uint32(bit)
    return symbols


def compress(documents: list[np.ndarray], terminals: int) -> dict:
    """Re-Pair compression of the documents of a shard, until no pair is frequent; each is an array of token ids."""
    symbols = np.concatenate(documents).astype(np.uint32)
    n_ids = np.array([len(d) for d in documents])
    ends = np.zeros(len(symbols), bool)
    ends[np.cumsum(n_ids) - 1] = True
    live = ~(ends | np.append(ends[1:], True))
    rules, lengths = np.zeros((0, 2), np.uint32), np.ones(terminals, np.int64)
    while live.any():
        symbols, ends, live, found = replace_pairs(symbols, ends, live, terminals + len(rules))
        rules, lengths = np.concatenate([rules, found]), np.concatenate([lengths, lengths[found].sum(axis=1)])
    width = max(16, int(terminals + len(rules) - 1).bit_length())
    return {"n_ids": n_ids, "n_symbols": np.diff(np.flatnonzero(ends), prepend=-1), "width": width,
            "symbols": packed(symbols, width), "terminals": terminals,
            "rules": rules.astype("<u4").tobytes(), "lengths": lengths[terminals:].astype("<u4").tobytes()}


class Shard:
    """Reads documents of a compressed shard in any order."""

    def __init__(self, row: dict):
        self.ends = np.cumsum(row["n_symbols"])
        self.symbols = unpacked(row["symbols"], int(self.ends[-1]), row["width"])
        rules, terminals = np.frombuffer(row["rules"], "<u4").reshape(-1, 2), row["terminals"]
        self.lengths = np.concatenate([np.ones(terminals, np.int64), np.frombuffer(row["lengths"], "<u4")])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.expanded = np.zeros(int(self.lengths.sum()), np.uint32)
        self.expanded[:terminals] = np.arange(terminals)
        # A rule refers to earlier symbols only; rules of equal depth are expanded together.
        depth = np.zeros(terminals + len(rules), np.int64)
        for i, (a, b) in enumerate(rules.tolist(), terminals):
            depth[i] = max(depth[a], depth[b]) + 1
        for level in range(1, int(depth.max(initial=0)) + 1):
            at = np.flatnonzero(depth == level)
            ids = self.expand(rules[at - terminals].ravel())
            self.expanded[self._places(at)] = ids

    def _places(self, symbols: np.ndarray) -> np.ndarray:
        return places_of(self.starts[symbols], self.lengths[symbols])

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        return self.expanded[self._places(symbols)]

    def document(self, number: int) -> np.ndarray:
        """Token ids of one document."""
        return self.expand(self.symbols[self.ends[number - 1] if number else 0 : self.ends[number]])


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``BLOCK_BYTES`` of ``text``."""
    held, size = [], 0
    for batch in batches:
        ends, at = np.append(0, np.cumsum(pc.binary_length(batch["text"]), dtype=np.int64)), 0
        while at < len(batch):
            end = min(int(np.searchsorted(ends, ends[at] + BLOCK_BYTES - size)), len(batch))
            held.append(batch.slice(at, end - at))
            size, at = size + int(ends[end] - ends[at]), end
            if size >= BLOCK_BYTES:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every whole text and write the shards to the new folder ``path``.

    ``tokenizer`` is a tokenizers JSON file.  NULL texts are empty; every
    document ends with ``END_ID``.  Documents are in ascending id order, NULL ids
    first; rows that repeat an id are all kept.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    from tokenizers import Tokenizer

    terminals = Tokenizer.from_str(definition).get_vocab_size()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    order = ["id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        partition, part, size = TaskContext.get().partitionId(), 0, 0
        ids: list = []
        documents: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            # Arrow keeps the memory of the texts and pieces that are done with, even after the task.
            pa.default_memory_pool().release_unused()
            row = compress(documents, terminals) | {"partition": partition, "part": part}
            columns = {k: pa.array([v]) for k, v in row.items() if k not in ("n_ids", "n_symbols")}
            columns |= {k: pa.array([row[k]], pa.list_(pa.int64())) for k in ("n_ids", "n_symbols")}
            columns["doc_ids"] = pa.array([ids], pa.list_(id_type))
            return pa.RecordBatch.from_pydict({k: columns[k] for k in names})

        for rows in text_blocks(batches):
            id_type = rows.schema.field("id").type
            found = worker_encoder(shared.value).encode(rows["text"].cast(pa.string()))
            for name, document in zip(rows["id"].to_pylist(), found, strict=True):
                ids.append(name)
                documents.append(document)
                size += len(document)
                if size >= SHARD_IDS:
                    yield shard()
                    ids, documents, size, part = [], [], 0, part + 1
        if documents:
            yield shard()

    fields = {"partition": "long", "part": "long", "doc_ids": f"array<{kind}>", "n_ids": "array<long>",
              "n_symbols": "array<long>", "symbols": "binary", "width": "long", "terminals": "long", "rules": "binary",
              "lengths": "binary"}
    names = list(fields)
    ordered.mapInArrow(encode, ", ".join(f"{k} {v}" for k, v in fields.items())).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the shards.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of the ids as unsigned 32-bit little-endian numbers.
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    # One small row per shard.
    sizes = shards.select("partition", "part", F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"))
    before = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("partition", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in batch.schema.names if name != "doc_ids"}
                shard, n_ids = Shard(row), np.array(row["n_ids"], np.int64)
                ids, ends = shard.expand(shard.symbols).astype("<u4"), np.cumsum(n_ids)
                sums = [zlib.crc32(ids[end - n : end]) for end, n in zip(ends.tolist(), n_ids.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_ids"][i].values, "place": pa.array(np.cumsum(n_ids) - n_ids), "n_tokens": pa.array(n_ids),
                    "ids_crc32": pa.array(sums, pa.int64()), "partition": pa.array([row["partition"]] * len(n_ids), pa.int64()),
                    "part": pa.array([row["part"]] * len(n_ids), pa.int64())})

    decoded = shards.mapInArrow(
        decode, f"doc_id {kind}, place long, n_tokens long, ids_crc32 long, partition long, part long")
    return decoded.join(starts, ["partition", "part"]).select(
        "doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files under the shared folder and report every document as read back.

    ``tokenizer_dir`` (default: environment variable ``TOKENIZER_DIR``) holds ``byte_bpe_50k.json``.
    """
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(corpus_table(spark, root, "documents").select("doc_id", "text"), tokenizer, path)
    return read_token_files(spark, path)
