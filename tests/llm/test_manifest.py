"""The hash tree against a plain recursive one, for sources of every size around the families' and blocks' edges."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from reelstore.llm.manifest import inclusion_proofs, verify_copies

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, leaf string, root int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """Root of a tree and, per leaf, its siblings from the bottom up."""
    if len(nodes) == 1:
        return nodes[0], [""]
    families = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    root, above = climb([digest(*family) for family in families])
    return root, ["".join(f[:i] + f[i + 1 :]) + above[n] for n, f in enumerate(families) for i in range(len(f))]


def brute(rows: list[tuple]) -> dict:
    def order(row):
        return (row[1] is not None, (row[1] or "").encode(), row[0] is not None, row[0] or 0, leaf_of(*row[:5]))

    sources = [list(group) for _, group in groupby(sorted(rows, key=order), key=lambda row: row[1])]
    trees = [climb([leaf_of(*row[:5]) for row in group]) for group in sources]
    root, above = climb([subroot for subroot, _ in trees])
    return {row[4]: (leaf_of(*row[:5]), subroot, root, digest(siblings[i] + above[n]))
            for n, (group, (subroot, siblings)) in enumerate(zip(sources, trees, strict=True)) for i, row in enumerate(group)}


def test_proofs_equal_a_recursive_tree(spark):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 256, "big": 257, "hot": 4500, "one": 1} | {f"s{i}": 2 for i in range(12)}
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 1
            text = f"Text {number}"
            rows.append((number % 3000, source, "en" if number % 3 else None, len(text), text,
                         text.lower() if number % 7 == 0 else text, "clash", 1))
    rows.append((None, "a", None, None, None, None, None, None))
    wanted = brute(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = verify_copies(docs).collect()
    assert len(found) == len(rows)
    by_leaf = {row[0]: row for row in wanted.values()}
    changed = {wanted[row[4]][0] for row in rows if row[4] != row[5]}
    for row in found:
        assert (row.leaf, row.subroot, row.root, row.proof_sha256) == by_leaf[row.leaf]
        assert row.verified == (row.leaf not in changed) == (row.folded_root == row.root)


def test_repeated_rows_and_empty_tables(spark):
    leaves = spark.createDataFrame([(1, "a", "x")] * 40, "doc_id long, source string, leaf string")
    found = inclusion_proofs(leaves)
    assert found.count() == 40 and found.select("root").distinct().count() == 1
    assert inclusion_proofs(leaves.filter(F.lit(False))).count() == 0
