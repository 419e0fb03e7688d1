"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

Everything is Spark SQL expressions, evaluated inside the scan's stage: no
shuffle, and no row leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.llm.expressions import bind, corpus_table, running_sum, total


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a quick test a text must pass before ``pattern`` is searched.
    ``score`` is the confidence of a confirmed span without context;
    ``context`` words shortly before it add ``CONTEXT_BONUS``.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str


# A pattern that begins with a run of characters may only start at the run's
# first character or where the previous match ended; any other start would meet
# the same end.  Without that, a long run is searched once per character.
def _run(chars: str) -> str:
    return rf"(?:(?<![{chars}])|\G)[{chars}]++"


# Characters of an account number after its country and check digits.
IBAN_REST = {11: "NO", 12: "BE", 14: "DK|FI|FK|FO|GL|NL|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|MN|XK", 17: "CH|HR|LI|LV",
             18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 19: "AE|GI|IL|IQ|OM|SO|TL", 20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
             21: "AO|CV|GW|LY|MZ|PT|ST", 22: "DZ|IR|IS|TR", 23: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
             24: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 25: "BR|EG|PS|QA|UA", 26: "JO|KW|MU|YE",
             27: "MT|SC", 28: "LC", 29: "RU"}
IBAN = "|".join(rf"(?:{lands})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{rest}}}" for rest, lands in IBAN_REST.items())

KINDS = (
    Kind("email", _run("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write"),
    Kind("ip", _run("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.8, "ip|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.8, "phone|call|tel|mobile|fax"),
    Kind("iban", rf"\b(?:{IBAN})\b", r"\b[A-Z]{2}[0-9]{2}", 0.8, "iban|account|bank|transfer"),
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
         r"[0-9]{3}[\x20.-][0-9]{4}", 0.3, "phone|call|tel|mobile|fax"),
)
BASE_KINDS = KINDS[:4]
CONTEXT_BONUS = 0.4
CONTEXT_CHARS = 40
MIN_SCORE = 0.5


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def weighed(i: Column) -> Column:
        digit = F.substring(digits, -i, 1).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return total(F.transform(F.sequence(F.lit(1), F.length(digits)), weighed)) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number (letters and digits) leaves remainder 1, as IBANs must."""
    chars = F.split(F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4)), "")

    def step(left: Column, char: Column) -> Column:
        return F.when(char == "", left).when(char.between("0", "9"), (left * 10 + char.cast("int")) % 97) \
            .otherwise((left * 100 + F.ascii(char) - 55) % 97)

    return F.aggregate(chars, F.lit(0), step) == 1


def confirmed(kind: Kind, found: Column) -> Column:
    """Whether a proposed string passes its kind's checks."""
    digits = F.regexp_replace(found, "[^0-9]+", "")
    if kind.name == "ip":
        small = r"\A0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"
        return F.forall(F.split(found, r"\."), lambda part: part.rlike(small))
    if kind.name == "card":
        return F.length(digits).between(16, 19) & luhn(digits)
    if kind.name == "phone":
        return F.length(digits).between(8, 15)
    if kind.name == "iban":
        return mod97(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def spans_of(kind: Kind, text: Column) -> Column:
    """Confirmed spans of one kind: ``kind, start, end, score``; code points, ``end`` exclusive, leftmost first.

    Splitting the text at the matches gives the text between them, whose
    lengths place each match.
    """
    span = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"

    def placed(found: Column) -> Column:
        between = F.split(text, kind.pattern, -1)
        lengths = F.transform(found, lambda m: F.length(m).cast("long"))
        gaps = F.transform(between, lambda m: F.length(m).cast("long"))
        ends = running_sum(F.zip_with(F.slice(gaps, 1, F.size(found)), lengths, lambda g, m: g + m))
        rows = F.arrays_zip(found.alias("value"), ends.alias("end"), F.slice(between, 1, F.size(found)).alias("before"),
                            F.transform(found, lambda _, i: i).alias("at"))
        return bind(rows, judged)

    def judged(rows: Column) -> Column:
        kept = F.filter(rows, lambda r: confirmed(kind, r["value"]))
        near = rf"(?i)\b(?:{kind.context})"

        def scored(r: Column) -> Column:
            # A match has at least two characters, so this many of them reach back far enough.
            count = F.least(r["at"], F.lit(CONTEXT_CHARS // 2))
            earlier = F.transform(F.slice(rows, r["at"] - count + 1, count), lambda e: F.substring(
                F.concat(e["before"], e["value"]), -CONTEXT_CHARS, CONTEXT_CHARS))
            lead = F.substring(F.concat(F.array_join(earlier, ""), r["before"]), -CONTEXT_CHARS, CONTEXT_CHARS)
            score = F.lit(kind.score) + F.when(lead.rlike(near), CONTEXT_BONUS).otherwise(0.0)
            return F.struct(F.lit(kind.name).alias("kind"), (r["end"] - F.length(r["value"])).alias("start"),
                            r["end"].alias("end"), F.least(score, F.lit(1.0)).alias("score"))

        return F.filter(F.transform(kept, scored), lambda r: r["score"] >= MIN_SCORE)

    hinted = text.contains("@") if kind.hint == "@" else text.rlike(kind.hint)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(hinted, bind(found, placed)).otherwise(F.array()).cast(span)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, spans``: every confirmed span of personal data in each row's whole text.

    One row per input row, repeated rows included; a NULL or empty text has an
    empty list.  Spans of one kind do not overlap; spans of different kinds may.
    Only the two named columns are read, so other columns may have any name.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = [spans_of(kind, text) for kind in KINDS]
    return docs.select(F.col(id_column), F.concat(*found).alias("spans"))


def joined_spans(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of the base kinds, a digest of their places and all spans as text."""
    names = [kind.name for kind in BASE_KINDS]
    found = find_personal_data(corpus_table(spark, root, "documents"))

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    base = F.filter("spans", lambda s: s["kind"].isin(names))
    return found.select("doc_id", *[count(name) for name in names],
                        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))
