"""Column expressions for headerless, tab-separated text lines.

Every function here returns a ``pyspark.sql.Column`` built only from Spark's
built-in expressions, so it stays inside whole-stage code generation and runs
on the executors.  Nothing here collects data or calls Python per row.

Conventions shared by all jobs:

* A line splits on one separator character.  Trailing empty fields are
  dropped, leading and inner empty fields are kept.  An empty line therefore
  has one (empty) field and a line made only of separators has none.
* Fields are read by 0-based position; a missing field is ``null``.
* Integers are an optional ``+``/``-`` followed by ASCII digits only and must
  fit the target width; anything else (spaces, decimals, other digit scripts)
  is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters that need a backslash to be taken literally in a Java regex.
_REGEX_META = set(".$|()[]{}^?*+\\")

# Optional sign, then ASCII digits only.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# ASCII digits only (no sign).
DIGITS_TEXT = r"\A[0-9]+\z"

# White space as the page-view job defines a blank url: U+0009-U+000D,
# U+001C-U+001F and the Unicode space, line and paragraph separators, except
# the non-breaking ones U+00A0, U+2007 and U+202F.
BLANK_TEXT = (
    r"\A[\x{9}-\x{D}\x{1C}-\x{1F}\x{20}\x{1680}\x{2000}-\x{2006}"
    r"\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*\z"
)

# A decimal number with optional sign, optional decimal point (at least one
# digit) and optional exponent, surrounded by any characters up to U+0020.
# Group 1 is the number without the surrounding characters.
DECIMAL_TEXT = (
    r"\A[\x{0}-\x{20}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    r"[\x{0}-\x{20}]*\z"
)

# Exactly one ASCII digit among any number of other characters.
ONE_DIGIT_TEXT = r"\A[^0-9]*[0-9][^0-9]*\z"

# A track time written as 'yyyy-MM-dd HH:mm:ss'.
TRACK_TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Largest epoch-millisecond value a Spark timestamp (microseconds in a long)
# can hold.
MAX_TIMESTAMP_MILLIS = 9223372036854775


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split_pattern(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError(f"separator must be one character, got {sep!r}")
    return "\\" + sep if sep in _REGEX_META else sep


def split_fields(line: ColumnOrName, sep: str = "\t") -> Column:
    """Split ``line`` on ``sep``, dropping trailing empty fields only."""
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(sep))
    return F.when(
        (trimmed == F.lit("")) & (line != F.lit("")),
        F.array().cast("array<string>"),
    ).otherwise(F.split(trimmed, _split_pattern(sep)))


def field(fields: ColumnOrName, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or null when absent."""
    return F.get(_col(fields), index)


def field_count(fields: ColumnOrName) -> Column:
    """Number of fields of a split line."""
    return F.size(_col(fields))


def is_integer(text: ColumnOrName, sql_type: str = "int") -> Column:
    """True when ``text`` is a signed ASCII integer that fits ``sql_type``.

    Never null: a null input is not an integer.
    """
    text = _col(text)
    ok = text.rlike(INTEGER_TEXT) & text.try_cast(sql_type).isNotNull()
    return F.coalesce(ok, F.lit(False))


def parse_integer(text: ColumnOrName, sql_type: str = "int") -> Column:
    """``text`` as ``sql_type`` when :func:`is_integer` holds, else null."""
    text = _col(text)
    return F.when(is_integer(text, sql_type), text.try_cast(sql_type))


def is_blank(text: ColumnOrName) -> Column:
    """True when ``text`` is empty or only white space (see ``BLANK_TEXT``).

    A null input counts as blank.
    """
    return F.coalesce(_col(text).rlike(BLANK_TEXT), F.lit(True))


def is_decimal(text: ColumnOrName) -> Column:
    """True when ``text`` is a decimal number as ``DECIMAL_TEXT`` describes."""
    return F.coalesce(_col(text).rlike(DECIMAL_TEXT), F.lit(False))


def parse_decimal(text: ColumnOrName) -> Column:
    """``text`` as a double when :func:`is_decimal` holds, else null."""
    text = _col(text)
    number = F.regexp_extract(text, DECIMAL_TEXT, 1)
    return F.when(is_decimal(text), number.try_cast("double"))


def has_one_digit(word: ColumnOrName) -> Column:
    """True when ``word`` holds exactly one ASCII digit 0-9."""
    return F.coalesce(_col(word).rlike(ONE_DIGIT_TEXT), F.lit(False))


def epoch_millis_to_timestamp(text: ColumnOrName) -> Column:
    """Epoch milliseconds written as ASCII digits, as a timestamp; else null."""
    millis = F.when(_col(text).rlike(DIGITS_TEXT), _col(text).try_cast("bigint"))
    return F.when(millis <= F.lit(MAX_TIMESTAMP_MILLIS), F.timestamp_millis(millis))


def epoch_millis_hour(text: ColumnOrName) -> Column:
    """The UTC hour (as a timestamp) of epoch milliseconds written as digits."""
    millis = F.when(_col(text).rlike(DIGITS_TEXT), _col(text).try_cast("bigint"))
    hour_start = millis - F.pmod(millis, F.lit(3_600_000))
    return F.when(millis <= F.lit(MAX_TIMESTAMP_MILLIS), F.timestamp_millis(hour_start))


def parse_track_time(text: ColumnOrName) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' UTC time as a timestamp; null when invalid.

    The zone is part of the parsed text, so the result does not depend on the
    session time zone.
    """
    text = _col(text)
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")
    )
    return F.when(text.rlike(TRACK_TIME_TEXT), parsed)


def utc_day(ts: ColumnOrName) -> Column:
    """The UTC date of a timestamp, in any session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86_400).cast("int"))


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def key_hash_bucket(key: ColumnOrName, buckets: int) -> Column:
    """Shard number of a text key, as the page-view job's output files use.

    ``h`` starts at 1 and for each UTF-8 byte ``b`` of the key becomes
    ``(31 * h + b) mod 2^31``; the shard is ``h mod buckets``.  The bytes come
    from the key's hex form, so the fold runs as one ``aggregate`` expression.
    """
    hexed = F.hex(F.encode(_col(key), "UTF-8"))
    n_bytes = F.length(hexed) / 2
    byte_values = F.transform(
        F.sequence(F.lit(0), (n_bytes - 1).cast("int")),
        lambda i: F.conv(F.substring(hexed, i * 2 + 1, 2), 16, 10).cast("bigint"),
    )
    byte_values = F.when(n_bytes > 0, byte_values).otherwise(F.array().cast("array<bigint>"))
    folded = F.aggregate(
        byte_values,
        F.lit(1).cast("bigint"),
        lambda h, b: F.pmod(h * 31 + b, F.lit(2147483648).cast("bigint")),
    )
    return F.pmod(folded, F.lit(buckets)).cast("int")


def shortest_decimal(number: ColumnOrName) -> Column:
    """A double as text with the fewest digits that read back as the same number.

    The form is that of a cast (``3000.0``, ``1.0E7``, ``1.5E-4``), which for some
    numbers, such as 2e23, has more digits than needed.
    """
    value = _col(number)
    text = value.cast("string")
    long = F.length(F.regexp_replace(text, r"E.*|[-.]", "")) >= 16
    # As 1.500000e-04; the first that reads back as the number is the shortest.
    rounded = [F.format_string(f"%.{digits}e", value) for digits in range(13, 16)]
    found = F.coalesce(*[F.when(r.cast("double") == value, r) for r in rounded])
    mantissa = F.regexp_replace(F.regexp_extract(found, r"^(-?[0-9]\.[0-9]+?)0*e", 1), r"\.$", ".0")
    scientific = F.concat(mantissa, F.lit("E"), F.regexp_extract(found, r"e(.*)$", 1).cast("int").cast("string"))
    plain = F.regexp_extract(found.cast("decimal(38,22)").cast("string"), r"^(-?[0-9]+\.[0-9]+?)0*$", 1)
    size = F.abs(value)
    shorter = F.when((size >= 1e7) | (size < 1e-3), scientific).otherwise(plain)
    return F.when(long & found.isNotNull(), shorter).otherwise(text)


def tsv_line(*cols: ColumnOrName) -> Column:
    """Join columns with TAB; a null prints as the text ``null``.

    Numbers print as Spark casts them to text (doubles as ``3000.0`` or
    ``1.0E7``).
    """
    return F.concat_ws(
        "\t", *[F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    )


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Reason of the first rule whose check fails, or null when all pass.

    ``rules`` is an ordered list of ``(reason, passes)`` pairs.  A row is
    charged to its first failure only.  A null check counts as a failure.
    """
    reason = F.lit(None).cast("string")
    for name, passes in reversed(rules):
        reason = F.when(~F.coalesce(passes, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason
