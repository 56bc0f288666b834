"""Column functions: every one is a built-in Spark expression, so it stays in
whole-stage codegen and runs the same on batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.schemas import CALL_TIME_FORMAT, CALL_TIME_PATTERN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_of(red: str | Column = "red", blue: str | Column = "blue",
            green: str | Column = "green", strict: bool = False) -> Column:
    """Line of a stop row from its flags, first true flag wins.

    A null flag counts as false.  The stop transform never reads ``green``:
    a row with neither red nor blue is labelled green.  ``strict=True`` also
    checks ``green`` and gives null for a row with no true flag.
    """
    expr = (F.when(F.coalesce(_col(red), F.lit(False)), F.lit("red"))
            .when(F.coalesce(_col(blue), F.lit(False)), F.lit("blue")))
    if strict:
        return expr.when(F.coalesce(_col(green), F.lit(False)), F.lit("green"))
    return expr.otherwise(F.lit("green"))


def slug(name: str | Column) -> Column:
    """Topic-safe form of a station name.

    Lower case, '/' becomes '_and_', space and '-' become '_', apostrophes
    are removed; every other character stays.
    """
    lowered = F.lower(_col(name))
    return F.translate(F.replace(lowered, F.lit("/"), F.lit("_and_")), " -'", "__")


def display_label(c: str | Column, title: bool = False) -> Column:
    """Underscores to spaces; ``title=True`` also capitalises each word."""
    spaced = F.replace(_col(c), F.lit("_"), F.lit(" "))
    return F.initcap(spaced) if title else spaced


# Train status codes 0, 1, 2 in code order.
TRAIN_STATUS_NAMES = ["out_of_service", "in_service", "broken_down"]


def enum_name(c: str | Column, names: list[str] = TRAIN_STATUS_NAMES,
              default: str = "out_of_service") -> Column:
    """Name of an integer code by position in ``names``; null or unknown
    codes give ``default``."""
    return F.coalesce(F.get(F.array(*[F.lit(n) for n in names]), _col(c)), F.lit(default))


def vehicle_id(line: str | Column, number: str | Column) -> Column:
    """Train id of a line and number: 'BL007' for blue 7."""
    return F.format_string("%sL%03d", F.upper(F.substring(_col(line), 1, 1)), _col(number))


def valid_vehicle_id(train_id: str | Column, line: str | Column) -> Column:
    """True when ``train_id`` is exactly ``vehicle_id(line, n)`` for some n >= 0:
    the line's initial, 'L', then three digits, or more digits without a
    leading zero."""
    pattern = F.concat(F.lit("^"), F.upper(F.substring(_col(line), 1, 1)),
                       F.lit(r"L([0-9]{3}|[1-9][0-9]{3,})\z"))
    return F.coalesce(F.regexp_like(_col(train_id), pattern), F.lit(False))


def strict_timestamp(c: str | Column, fmt: str = CALL_TIME_FORMAT,
                     pattern: str = CALL_TIME_PATTERN) -> Column:
    """Parse text in exactly one layout as a timestamp in the session zone;
    anything else, or an impossible date, gives null."""
    text = _col(c)
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(fmt)))


def millis_time(c: str | Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_col(c))


def message_key(time_col: str | Column) -> Column:
    """Message key record ``{timestamp: epoch milliseconds}`` of a time."""
    return F.struct(F.unix_millis(_col(time_col)).alias("timestamp"))


def window_bounds(window: str | Column = "window") -> list[Column]:
    """Window start and end as 'yyyy-MM-dd HH:mm:ss' text."""
    w = _col(window)
    return [F.date_format(w.start, "yyyy-MM-dd HH:mm:ss").alias("start"),
            F.date_format(w.end, "yyyy-MM-dd HH:mm:ss").alias("end")]


def platform_side(direction: str | Column) -> Column:
    """Platform side of a direction: 'a' only for exactly 'a', else 'b'."""
    return F.when(F.coalesce(_col(direction) == F.lit("a"), F.lit(False)), F.lit("a")).otherwise(F.lit("b"))


# Board colours per line name; any other line gets the fallback.
LINE_COLORS = {"blue": "#1E90FF", "red": "#DC143C", "green": "#32CD32"}
FALLBACK_COLOR = "0xFFFFFF"


def line_color(line: str | Column) -> Column:
    expr = None
    for name, colour in LINE_COLORS.items():
        cond = _col(line) == F.lit(name)
        expr = F.when(cond, F.lit(colour)) if expr is None else expr.when(cond, F.lit(colour))
    return expr.otherwise(F.lit(FALLBACK_COLOR))


EMPTY_PLATFORM = "---"


def platform_cell(train_id: str | Column) -> Column:
    return F.coalesce(_col(train_id), F.lit(EMPTY_PLATFORM))


def truncate_int(c: str | Column) -> Column:
    """Truncate toward zero to an integer (-3.7 gives -3)."""
    return _col(c).cast("int")
