"""Find passwords, keys and tokens in documents.

Known formats are found by pattern. Secrets of unknown format look random, so
longer strings with a digit, or with both upper and lower case, are also read
through a sliding window: the Shannon entropy of its characters, kept up to date as one character enters and one
leaves, must exceed the limit of the string's character class. Strings on the
allow-list are public by nature and are passed over.

Everything is a Spark expression on the text within its row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.sources.tables import read_table

NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGNED = f"{NAME}([A-Za-z0-9+/_.=-]+)"
#: Kinds in the order of equal starts. Runs are maximal, so their least length can be part of the pattern.
PATTERNS = {
    "assign": ASSIGNED,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6

#: A digit, or letters of both cases.
MIXED = "[A-Za-z+/_=-]*+[0-9]|[a-z+/_=-]*+[A-Z][A-Z+/_=-]*+[a-z]|[A-Z+/_=-]*+[a-z][a-z+/_=-]*+[A-Z]"
CANDIDATE = rf"(?={MIXED})[A-Za-z0-9+/_=-]{{20,}}"
#: Known secrets, and long strings between them that begin at a word's start or right after a known one.
KNOWN = "|".join([f"{NAME}[A-Za-z0-9+/_.=-]{{{MIN_ASSIGNED_CHARS},}}", PATTERNS["access"], PATTERNS["hex"]])
KNOWN_OR_CANDIDATE = rf"{KNOWN}|(?:(?<![A-Za-z0-9+/_=-])|\G)(?={MIXED})(?:(?!{KNOWN})[A-Za-z0-9+/_=-]){{20,}}"
WINDOW = 20
#: Character classes from narrow to wide, with the entropy in bits that a window must reach.
CLASSES = (("^[0-9]+$", 3.1), ("^[0-9A-Fa-f-]+$", 3.3), ("", 3.7))
#: Identifiers, example values, dates and paths, which look random but are no secrets.
ALLOWED = (
    "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    "(?i)example|sample|placeholder|xxxx|0123456789|abcdefgh",
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "^/?([a-z0-9_-]+/)+[a-z0-9_-]*$",
)


def matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (exclusive, in code points) and ``found`` string of all matches, null if there is none.

    The matches and the gaps between them alternate, which gives their places.
    Adding to an array copies it, so places are found in blocks whose size is the
    root of their number, and only whole blocks are added to the result.
    """
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        one = F.struct(start.alias("start"), end.alias("end"), piece["found"].alias("found"))
        return F.when(piece["found"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["out"], F.array(one)).alias("out")))

    def place_all(pieces: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(pieces))).cast("int")

        def place_block(state: Column, block: Column) -> Column:
            placed = F.aggregate(F.slice(pieces, block * size + 1, size), F.struct(state["at"].alias("at"), nothing.alias("out")), place)
            return _bound(placed, lambda b: F.struct(b["at"].alias("at"), F.concat(state["out"], F.array(b["out"])).alias("out")))

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,found:string>>>").alias("out"))
        return F.flatten(F.aggregate(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / size).cast("int")), start, place_block, lambda s: s["out"]))

    return F.when(text.rlike(pattern), _bound(pieces, place_all))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def greatest_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of the string.

    With counts n of each character, a window of w characters has the entropy
    log2(w) - sum(n log2 n) / w. As the window moves, one character enters and
    one leaves, so only their two terms of the sum change.
    """
    return _bound(F.split(string, ""), lambda letters: _bound(F.array_distinct(letters), lambda known: _bound(
        F.transform(letters, lambda c: F.array_position(known, c).cast("int") - 1), lambda slots: _greatest_entropy(slots, F.size(known)))))


def _greatest_entropy(slots: Column, kinds: Column) -> Column:
    """As above, for characters numbered from 0."""

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def change(state: Column, slot: Column, by: int) -> Column:
        before = F.get(state["counts"], slot)
        counts = F.transform(state["counts"], lambda n, i: F.when(i == slot, n + by).otherwise(n))
        return F.struct(counts.alias("counts"), (state["sum"] + term(before + by) - term(before)).alias("sum"),
                        state["least"].alias("least"))

    def slide(state: Column, i: Column) -> Column:
        left = F.when(i < WINDOW, state).otherwise(change(state, F.get(slots, i - WINDOW), -1))
        return _bound(left, lambda state: _bound(change(state, F.get(slots, i), 1), lambda moved: F.struct(
            moved["counts"].alias("counts"), moved["sum"].alias("sum"),
            F.when(i >= WINDOW - 1, F.least(moved["least"], moved["sum"])).otherwise(moved["least"]).alias("least"))))

    start = F.struct(F.transform(F.sequence(F.lit(1), kinds), lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(float("inf")).alias("least"))
    return F.aggregate(F.sequence(F.lit(0), F.size(slots) - 1), start, slide,
                       lambda state: math.log2(WINDOW) - state["least"] / WINDOW)


def looks_random(string: Column) -> Column:
    """Whether a window reaches the limit of the string's character class, and no allow-list entry fits."""
    limit = F.coalesce(*[F.when(string.rlike(pattern), least) for pattern, least in CLASSES])
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    return ~allowed & (greatest_entropy(string) >= limit)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the matches of every kind as arrays ``assign``, ``access``, ``hex`` and ``random``.

    ``random`` leaves out what another kind already covers and tests the rest of
    such a string on its own. Null and empty texts have no matches.
    """
    text = F.col("text")
    found = documents.select("doc_id", *[matches(text, p).alias(k) for k, p in PATTERNS.items()],
                             matches(text, KNOWN_OR_CANDIDATE).alias("random"))
    long_enough = F.filter("assign", lambda m: F.length(F.regexp_extract(m["found"], ASSIGNED, 1)) >= MIN_ASSIGNED_CHARS)
    found = found.withColumn("assign", long_enough)
    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")
    found = found.select("doc_id", *[F.coalesce(k, nothing).alias(k) for k in (*PATTERNS, "random")])
    rest = F.filter("random", lambda m: m["found"].rlike(f"^{CANDIDATE}$") & ~m["found"].rlike(KNOWN))
    return found.withColumn("random", F.filter(rest, lambda m: looks_random(m["found"])))


def spans_text(*kinds: str) -> Column:
    """``kind:start:end`` of all matches, by start and then in the order of the kinds, joined by commas."""
    def named(order: int, kind: str) -> Column:
        return F.transform(kind, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    spans = F.concat(*[named(order, kind) for order, kind in enumerate(kinds)])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known format, and the places of all."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(spans_text(*PATTERNS), 256).alias("base_sha256"), spans_text(*PATTERNS, "random").alias("spans"))
