"""The ad record, its declared widths, and the grading rules kept as data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 18 columns of an ad version, in storage order, with their Spark types.
AD_FIELDS: list[tuple[str, T.DataType]] = [
    ("city", T.StringType()),
    ("content_chunk", T.StringType()),
    ("country", T.StringType()),
    ("date", T.DateType()),
    ("make", T.StringType()),
    ("mileage", T.IntegerType()),
    ("model", T.StringType()),
    ("price", T.DoubleType()),
    ("region", T.StringType()),
    ("title_chunk", T.StringType()),
    ("unique_id", T.StringType()),
    ("url_anonymized", T.StringType()),
    ("year", T.IntegerType()),
    ("doors", T.IntegerType()),
    ("fuel", T.StringType()),
    ("car_type", T.StringType()),
    ("transmission", T.StringType()),
    ("color", T.StringType()),
]
AD_COLUMNS = [name for name, _ in AD_FIELDS]
AD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in AD_FIELDS])
STRING_COLUMNS = [n for n, t in AD_FIELDS if isinstance(t, T.StringType)]

ID = "unique_id"
VERSION_DATE = "date"
PEER_KEYS = ["make", "model"]

# Free-text columns that users do not need in the graded output.
TEXT_COLUMNS = ["content_chunk", "title_chunk", "url_anonymized"]

# Public column order of an insight (the ad without its text columns).
PUBLIC_COLUMNS = [
    "city", "country", "date", "make", "mileage", "model", "price", "region",
    "unique_id", "year", "doors", "fuel", "car_type", "transmission", "color",
]
INSIGHT_COLUMNS = PUBLIC_COLUMNS + ["deal"]

# Declared widths of the string columns, in UTF-8 bytes.
BYTE_WIDTHS = {
    "city": 60, "country": 10, "make": 30, "model": 30, "region": 60,
    "title_chunk": 200, "unique_id": 200, "url_anonymized": 200, "fuel": 20,
    "car_type": 30, "transmission": 20, "color": 20, "content_chunk": 65535,
}

# Order used to pick the newest version of an ad after the date: each column
# descending with nulls last; the three text columns come last.
TIE_BREAK_COLUMNS = [
    "city", "country", "make", "mileage", "model", "price", "region", "year",
    "doors", "fuel", "car_type", "transmission", "color",
    "content_chunk", "title_chunk", "url_anonymized",
]

# JSON key of every column in the feed and in JSON exports.
FEED_KEYS = {
    "city": "city", "content_chunk": "contentChunk", "country": "country",
    "date": "date", "make": "make", "mileage": "mileage", "model": "model",
    "price": "price", "region": "region", "title_chunk": "titleChunk",
    "unique_id": "uniqueId", "url_anonymized": "urlAnonymized", "year": "year",
    "doors": "doors", "fuel": "fuel", "car_type": "carType",
    "transmission": "transmission", "color": "color",
}

# Field order of the headerless CSV export (the public columns plus the label).
EXPORT_FIELDS = INSIGHT_COLUMNS

# Deal labels by number of points, 0 to 3.
LABELS = ["Bad", "Average", "Interesting", "Good"]


@dataclass(frozen=True)
class Criterion:
    """One metric an ad is compared on against its peer average.

    ``better`` is ``"lower"`` when a value below the average is good (price,
    mileage) and ``"higher"`` otherwise (year). ``margin`` is the gap the ad
    must strictly exceed. ``missing_value`` replaces a null or zero value and
    ``missing_average`` a missing peer average; ``None`` means no substitute,
    so a missing side earns no point. ``integer_average`` truncates the peer
    average toward zero, as an integer column average does in SQL warehouses.
    """

    column: str
    better: str
    margin: float
    missing_value: float | None = None
    missing_average: float | None = None
    integer_average: bool = False
    zero_is_missing: bool = True


@dataclass(frozen=True)
class GradingRules:
    """A complete grading policy: metrics, baseline shape and labels."""

    name: str
    criteria: tuple[Criterion, ...]
    # "each": a group keeps every average it has; "complete": a group lacking
    # any average has no baseline at all.
    baseline: str = "each"
    # Ignore zero values when averaging.
    ignore_zero: bool = True
    labels: tuple[str, ...] = tuple(LABELS)


# Production rules: integer mileage and year averages, fallbacks for missing
# values and averages.
GUARDED = GradingRules(
    name="guarded",
    criteria=(
        Criterion("mileage", "lower", 50000, missing_value=800000, missing_average=0,
                  integer_average=True),
        Criterion("price", "lower", 4000, missing_value=100000, missing_average=0),
        Criterion("year", "higher", 3, missing_value=None, missing_average=3000,
                  integer_average=True, zero_is_missing=False),
    ),
)

# The production baseline with points awarded only on real comparisons.
NO_FALLBACKS = GradingRules(
    name="no_fallbacks",
    criteria=(
        Criterion("mileage", "lower", 50000, integer_average=True),
        Criterion("price", "lower", 4000),
        Criterion("year", "higher", 3, integer_average=True, zero_is_missing=False),
    ),
)

# Plain rules: fractional averages, complete baselines only, values
# compared as they are (a zero price or mileage is a value).
PLAIN = GradingRules(
    name="plain",
    criteria=(
        Criterion("mileage", "lower", 50000, zero_is_missing=False),
        Criterion("price", "lower", 4000, zero_is_missing=False),
        Criterion("year", "higher", 3, zero_is_missing=False),
    ),
    baseline="complete",
)

RULES = {r.name: r for r in (GUARDED, NO_FALLBACKS, PLAIN)}
