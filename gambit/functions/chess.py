"""Column expressions for chess scores, results and keyed splits.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where the optimizer allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around engine scores and CSV fields.
WHITE_SPACE = " \t\n\r\f\v"

# Engine score text forms.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
MATE_PATTERN = r"^#-?[0-9]+$"

# Game result classes: the result from White's side and its class label.
RESULT_LABELS = {0.0: 0, 0.5: 1, 1.0: 2}

# Game result text and White's points for it.
RESULT_POINTS = {"1-0": 1.0, "0-1": 0.0, "1/2-1/2": 0.5}
FINISHED_RESULTS = list(RESULT_POINTS)

FEATURES = ["Ply", "GamePly", "HasCastled", "Eval"]
TARGET = "Result"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Text with surrounding white space removed."""
    return F.trim(col_(c), F.lit(WHITE_SPACE))


def is_number_text(c: str | Column) -> Column:
    """True when the trimmed text is a decimal number with an optional sign."""
    return F.regexp_like(trim_ws(c), F.lit(NUMBER_PATTERN))


def eval_number(c: str | Column = "Eval") -> Column:
    """The engine score as a double; mate scores, empty text and junk give null."""
    t = trim_ws(c)
    return F.when(F.regexp_like(t, F.lit(NUMBER_PATTERN)), t.try_cast("double"))


def eval_form(c: str | Column = "Eval") -> Column:
    """Form of an engine score text: null, empty, number, mate or junk."""
    t = trim_ws(c)
    return (
        F.when(col_(c).isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(F.regexp_like(t, F.lit(NUMBER_PATTERN)), F.lit("number"))
        .when(F.regexp_like(t, F.lit(MATE_PATTERN)), F.lit("mate"))
        .otherwise(F.lit("junk"))
    )


def mate_in(c: str | Column = "Eval") -> Column:
    """Signed moves to mate for a mate score ('#3', '#-2'), else null."""
    t = trim_ws(c)
    return F.when(
        F.regexp_like(t, F.lit(MATE_PATTERN)), F.substring(t, 2, 64).try_cast("int")
    )


def encode_label(c: str | Column = TARGET, mapping: dict | None = None) -> Column:
    """Class label by exact equality with each mapped value; anything else is null."""
    mapping = RESULT_LABELS if mapping is None else mapping
    out = None
    for value, label in mapping.items():
        cond = col_(c) == F.lit(value)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("int"))


def has_valid_result(c: str | Column = TARGET) -> Column:
    return col_(c).isin(list(RESULT_LABELS))


def white_points(result: str | Column = "result") -> Column:
    """White's points for a finished game result text, null for unfinished."""
    r = col_(result)
    return (
        F.when(r == "1-0", F.lit(1.0))
        .when(r == "0-1", F.lit(0.0))
        .when(r == "1/2-1/2", F.lit(0.5))
    )


def is_finished(result: str | Column = "result") -> Column:
    return col_(result).isin(FINISHED_RESULTS)


def keyed_fraction_test(key: str | Column, seed: int, fraction: float) -> Column:
    """True for keys whose hashed position falls below ``fraction``.

    The first 8 hex digits of md5('<seed>:<key>') are compared with
    floor(fraction * 2^32) written as 8 lower-case hex digits. The test is
    deterministic per key, so copies of a row and re-runs agree whatever the
    partitioning.
    """
    bound = min(int(fraction * 2**32), 2**32 - 1)
    threshold = format(bound, "08x")
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), col_(key).cast("string"))), 1, 8)
    if fraction >= 1.0:
        return col_(key).isNotNull() | col_(key).isNull()
    return digest < F.lit(threshold)


def finite(c: str | Column) -> Column:
    """True when a double is neither null, NaN nor infinite."""
    x = col_(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def month_start(ts: str | Column) -> Column:
    return F.trunc(col_(ts), "month")


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of
    the session time zone."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), col_(ts))


def as_instant(ts: str | Column) -> Column:
    """A zone-less timestamp as a TIMESTAMP at the same wall-clock time in UTC,
    for event-time watermarks and windows."""
    return F.timestamp_micros(epoch_micros(ts))


def as_wall_clock(ts: str | Column) -> Column:
    """Inverse of ``as_instant``: back to a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_(ts)), epoch_ntz())
