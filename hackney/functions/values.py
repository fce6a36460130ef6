"""Column functions that turn raw CSV text into typed values.

Monthly trip files arrive as text. The rules below decide what counts as a
missing value, what integer text looks like and which time text is valid.
Every function returns a ``Column`` built from Spark's own expressions, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value in the raw files: the empty cell and
# the usual spellings of "not available" written by spreadsheet and
# dataframe tools. Everything else is kept exactly as written.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Integer text: digits with an optional sign, optionally followed by ".0",
# the way a float-typed export writes whole numbers.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0)?$"

DIGITS = "0123456789"

# Wall-clock time text, with no zone: "YYYY-MM-DD HH:MM:SS".
WALL_CLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True for null or for one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def text_or_null(c: Column | str) -> Column:
    """The text itself, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def double_or_null(c: Column | str) -> Column:
    """A double with floating NaN turned into null."""
    c = _col(c)
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def has_only_digits(c: Column) -> Column:
    """True for one or more digits 0 to 9 and nothing else."""
    return (c != "") & (F.ltrim(c, F.lit(DIGITS)) == "")


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_TEXT)


def integer_from_text(c: Column | str, what: str) -> Column:
    """Integer text ('1' or '1.0') as a bigint; missing tokens give null.

    Any other text stops the job with an error naming ``what``, because a
    fraction or a word in an integer column means the file is not what the
    load expects.
    """
    c = _col(c)
    digits = F.regexp_replace(c, r"\.0$", "").cast("bigint")
    # Nearly all values are plain digits, told so without the slower patterns.
    stem = F.when(c.endswith(".0"), F.substring(c, F.lit(1), F.length(c) - 2)).otherwise(c)
    return (
        F.when(is_missing_text(c), F.lit(None).cast("bigint"))
        .when(has_only_digits(stem), stem.cast("bigint"))
        .when(is_integer_text(c), digits)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what}: not integer text: "), c)).cast("bigint")
        )
    )


def is_wall_clock_text(c: Column | str) -> Column:
    """True when the text is a valid calendar time written YYYY-MM-DD HH:MM:SS."""
    c = _col(c)
    return c.rlike(WALL_CLOCK_TEXT) & c.try_cast("timestamp_ntz").isNotNull()


def lenient_time(c: Column | str) -> Column:
    """Wall-clock time text as timestamp_ntz; anything else becomes null.

    ``try_cast`` to timestamp_ntz rejects impossible dates and hours and never
    consults the session time zone, so 02:30 on a daylight-saving night stays
    02:30.
    """
    c = _col(c)
    return F.when(c.rlike(WALL_CLOCK_TEXT), c.try_cast("timestamp_ntz"))


def strict_time(c: Column | str, what: str) -> Column:
    """Like ``lenient_time`` but missing stays null and bad text fails the job."""
    c = _col(c)
    parsed = lenient_time(c)
    return (
        F.when(is_missing_text(c), F.lit(None).cast("timestamp_ntz"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what}: not a wall-clock time: "), c)).cast(
                "timestamp_ntz"
            )
        )
    )
