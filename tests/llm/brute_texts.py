"""Plain Python versions of the text operators' rules, and rows with every oddity the operators must take."""

from __future__ import annotations

import random
import re

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, doc string, spans string, words string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sentence(rng: random.Random, words: int, letters: str = "abcdefg") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


def odd_documents() -> list[tuple]:
    """Made-up documents: NULLs in every column, empty and long texts, copies, edits and repeated rows."""
    rng = random.Random(3)
    base = sentence(rng, 120)
    edits = [base.replace(f" {w} ", f" {w}x ", 1) for w in base.split()[5:100:9]]
    texts = [base, base.upper(), *edits, " ".join(edits[0].split()[:-4]), None, "", " \n\t ", "one", "one two", "123 456",
             sentence(rng, 20_000), "\n".join([sentence(rng, 60), base, sentence(rng, 10)]),
             "\n".join([base, "short", base]), "é ü \U0001f600 漢字 ß " * 20, *[sentence(rng, rng.randint(30, 90)) for _ in range(20)]]
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", None, "b")[i % 3], "x", None, "y") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[3], (None, base, None, None, None, None, None), (None, None, None, None, None, None, None)]
