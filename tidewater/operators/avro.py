"""Registry-framed Avro messages for flat records, as column expressions.

A frame is byte 0, the schema id as 4 big-endian bytes, then the Avro
binary encoding of one record.  The records here are flat: int and long
fields are zigzag varints, doubles 8 little-endian bytes, strings a varint
byte length and UTF-8 bytes, and a ``[null, T]`` union a varint branch index
(0 null, 1 value) then T.

Where a field starts depends on the lengths before it.  A record is therefore
read as a chain of columns: each field yields its value and the position behind
it, and the next field reads on from there.  A field that cannot be read yields
no position, so everything behind it is unreadable too.  Plain columns let Spark
compile each step; nested lambda functions would be interpreted for every row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (name, Avro kind) of a flat record; kinds: int, long, string, double, and
# each of them with nullable_ before it ([null, T] unions).
Field = tuple[str, str]

_DDL = {"int": "int", "long": "bigint", "string": "string", "double": "double"}
INT_RANGE = (-(1 << 31), (1 << 31) - 1)


# ---------------------------------------------------------------------------
# Encoding


def _zigzag(n: Column) -> Column:
    n = n.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def _varint_hex(column: str) -> Column:
    """Hex digits of the unsigned base-128 varint of the 64 bits held in the
    long column ``column``."""
    size = f"greatest(1, ceil(length(bin({column})) / 7))"
    byte = (f"(shiftrightunsigned({column}, 7 * i) & 127) | IF(i < {size} - 1, 128, 0)")
    return F.expr(f"array_join(transform(sequence(0, {size} - 1), i -> lpad(hex({byte}), 2, '0')), '')")


def _double_hex(column: str) -> Column:
    """Hex digits of the 8 little-endian bytes of a double.

    Its text in base 16 has the fraction's bits as they are stored, and the
    exponent; a number below the smallest usual one starts with 0.
    """
    text = F.format_string("%a", F.col(column))
    fraction = F.rpad(F.regexp_extract(text, r"\.([0-9a-f]+)p", 1), 13, "0")
    exponent = F.regexp_extract(text, r"p(-?[0-9]+)$", 1)
    parts = (F.when(F.isnan(column), F.concat(F.lit("7FF8"), F.repeat(F.lit("0"), 12)))
             .when(text.endswith("Infinity"), F.concat(F.when(F.col(column) > 0, "7FF").otherwise("FFF"), F.repeat(F.lit("0"), 13)))
             .otherwise(F.concat(F.lpad(F.hex(F.when(text.startswith("-"), 2048).otherwise(0)
                                              + F.when(text.contains("0x0."), 0).otherwise(exponent.cast("int") + 1023)), 3, "0"),
                                 F.when(text.contains("0x0.0p"), F.repeat(F.lit("0"), 13)).otherwise(fraction))))
    return _reversed_bytes(parts)


def _reversed_bytes(digits: Column) -> Column:
    return F.regexp_replace(digits, "^(..)(..)(..)(..)(..)(..)(..)(..)$", "$8$7$6$5$4$3$2$1")


def required_present(fields: Sequence[Field]) -> Column:
    """True when every non-union field is non-null."""
    cond = F.lit(True)
    for name, kind in fields:
        if not kind.startswith("nullable_"):
            cond = cond & F.col(name).isNotNull()
    return cond


def with_frame(df: DataFrame, fields: Sequence[Field], schema_id: int, out: str) -> DataFrame:
    """Add column ``out``: the framed Avro bytes of each row's record (null
    when a non-union field is null; such rows cannot be encoded)."""
    work = df
    pieces = [F.lit("00" + format(schema_id, "08X"))]
    for i, (name, kind) in enumerate(fields):
        base = kind.removeprefix("nullable_")
        z = f"_{out}_z{i}"
        if base == "double":
            piece = _double_hex(name)
        else:
            source = F.octet_length(F.col(name)) if base == "string" else F.col(name)
            work = work.withColumn(z, _zigzag(source))
            piece = _varint_hex(z)
        if base == "string":
            piece = F.concat(piece, F.hex(F.encode(F.col(name), "UTF-8")))
        if kind.startswith("nullable_"):
            piece = F.when(F.col(name).isNull(), F.lit("00")).otherwise(F.concat(F.lit("02"), piece))
        pieces.append(piece)
    work = work.withColumn(out, F.unhex(F.concat(*pieces)))
    return work.drop(*[f"_{out}_z{i}" for i in range(len(fields))])


# ---------------------------------------------------------------------------
# Decoding


# A varint of at most 64 bits: bytes with the top bit set, then one without.
_VARINT = "^(?:(?:[89A-F].){0,8}[0-7].|(?:[89A-F].){9}0[01])"


def _number(digits: Column) -> Column:
    """The unsigned integer that hex digits write."""
    return F.conv(digits, 16, 10).cast("long")


# The readers below read a value at the position in column _at and add it as
# column _value, and move _at behind it, or to null if there is no such value.


def _read_long(rows: DataFrame, frame: Column) -> DataFrame:
    digits, bits, at = F.col("_digits"), F.col("_bits"), F.col("_at")
    rows = rows.withColumn("_digits", F.regexp_extract(F.hex(F.substring(frame, at + 1, F.lit(10))), _VARINT, 0))
    # Most varints are lengths, branches and small numbers of one byte, so only longer ones are put together byte by byte.
    places = F.sequence(F.length(digits) - 1, F.lit(1), F.lit(-2))
    longer = F.aggregate(places, F.lit(0).cast("long"), lambda bits, place: F.shiftleft(bits, 7).bitwiseOR(
        _number(F.substring(digits, place, F.lit(2))).bitwiseAND(F.lit(127))))
    rows = rows.withColumn("_bits", F.when(F.length(digits) == 2, _number(digits)).when(digits != "", longer))
    return rows.withColumns({"_value": F.shiftrightunsigned(bits, 1).bitwiseXOR(-bits.bitwiseAND(F.lit(1).cast("long"))),
                             "_at": F.when(digits != "", at + F.shiftright(F.length(digits), 1))})


def _read_int(rows: DataFrame, frame: Column) -> DataFrame:
    fits = F.col("_value").between(*INT_RANGE)
    return _read_long(rows, frame).withColumns({"_value": F.when(fits, F.col("_value").cast("int")), "_at": F.when(fits, F.col("_at"))})


def _read_string(rows: DataFrame, frame: Column) -> DataFrame:
    size, at = F.col("_value"), F.col("_at")
    fits = (size >= 0) & (size <= F.length(frame) - at)
    text = F.when(fits, F.substring(frame, at + 1, size.cast("int")).cast("string"))
    return _read_long(rows, frame).withColumns({"_value": text, "_at": F.when(F.is_valid_utf8(text), at + size.cast("int"))})


def _read_double(rows: DataFrame, frame: Column) -> DataFrame:
    digits, at = F.col("_digits"), F.col("_at")
    sign = F.when(digits.substr(1, 1) >= "8", -1.0).otherwise(1.0)
    exponent = _number(digits.substr(1, 3)).bitwiseAND(F.lit(2047))
    fraction = _number(digits.substr(4, 13)).cast("double")
    size = (F.when((exponent == 2047) & (fraction == 0), float("inf")).when(exponent == 2047, float("nan"))
            .when(exponent == 0, fraction * F.pow(F.lit(2.0), F.lit(-1074)))
            .otherwise((fraction * F.pow(F.lit(2.0), F.lit(-52)) + 1) * F.pow(F.lit(2.0), exponent - 1023)))
    whole = F.length(digits) == 16
    rows = rows.withColumn("_digits", _reversed_bytes(F.hex(F.substring(frame, at + 1, F.lit(8)))))
    return rows.withColumns({"_value": F.when(whole, sign * size), "_at": F.when(whole, at + 8)})


_READERS = {"int": _read_int, "long": _read_long, "string": _read_string, "double": _read_double}


def _read_field(rows: DataFrame, frame: Column, kind: str) -> DataFrame:
    base = kind.removeprefix("nullable_")
    if base == kind:
        return _READERS[kind](rows, frame)
    branch, at = F.col("_value"), F.col("_at")
    rows = _read_long(rows, frame).withColumns({"_behind_null": F.when(branch == 0, at), "_at": F.when(branch == 1, at)})
    return _READERS[base](rows, frame).withColumn("_at", F.coalesce("_at", "_behind_null"))


def decoded(rows: DataFrame, frame: str, records: Mapping[int, Sequence[Field]], out: str) -> DataFrame:
    """Add column ``out``: the record of a frame column, by the schema id that the frame names.

    A struct of outcome and the fields of all ``records``.  outcome is 'ok',
    'bad_frame' (no frame, or no byte 0 first), 'unknown_schema' (an id that
    is not in ``records``) or 'bad_body' (the rest is not exactly one record);
    fields are null unless it is 'ok' and the record has them.
    """
    source, columns = F.col(frame), rows.columns
    kinds = {name: _DDL[kind.removeprefix("nullable_")] for fields in records.values() for name, kind in fields}
    framed = F.coalesce((F.length(source) >= 5) & (F.hex(F.substring(source, 1, 1)) == "00"), F.lit(False))
    rows = rows.withColumn("_schema", F.when(framed, _number(F.hex(F.substring(source, 2, 4))))).withColumn("_whole", F.lit(False))
    values: dict[str, list[Column]] = {name: [] for name in kinds}
    for known, fields in records.items():
        # Frames of other schemas have no position here, so nothing is read from them.
        rows = rows.withColumn("_at", F.when(F.col("_schema") == known, F.lit(5)))
        for name, kind in fields:
            rows = _read_field(rows, source, kind).withColumnRenamed("_value", f"_{known}_{name}")
            values[name].append(F.col(f"_{known}_{name}").cast(kinds[name]))
        rows = rows.withColumn("_whole", F.col("_whole") | F.coalesce(F.col("_at") == F.length(source), F.lit(False)))
    outcome = (F.when(F.col("_schema").isNull(), "bad_frame").when(~F.col("_schema").isin(*records), "unknown_schema")
               .when(~F.col("_whole"), "bad_body").otherwise("ok"))
    found = [F.when(F.col("_whole"), F.coalesce(*several)).alias(name) for name, several in values.items()]
    return rows.select(*columns, F.struct(outcome.alias("outcome"), *found).alias(out))


def decode_frames(df: DataFrame, keep: Sequence[str], frames: Mapping[str, Mapping[int, Sequence[Field]]]) -> DataFrame:
    """Columns ``keep`` of ``df``, outcome, and the fields of its frame columns.

    ``frames`` gives the known records of each frame column.  outcome is the
    first one that is not 'ok', in the order of ``frames``, and every field is
    null unless all are.
    """
    rows = df.select(*dict.fromkeys([*keep, *frames]))
    for column, records in frames.items():
        rows = decoded(rows, column, records, f"_read_{column}")
    # Behind a generator a frame is decoded once: filters and columns that use the result stay above it.
    read = F.struct(*[F.col(f"_read_{column}").alias(column) for column in frames])
    rows = rows.select(*keep, F.explode(F.array(read)).alias("_read"))
    outcome = F.lit("ok")
    for column in reversed(frames):
        one = F.col(f"_read.{column}.outcome")
        outcome = F.when(one != "ok", one).otherwise(outcome)
    names = [(column, name) for column, records in frames.items()
             for name in dict.fromkeys(name for fields in records.values() for name, _ in fields)]
    rows = rows.withColumn("outcome", outcome)
    return rows.select(*keep, "outcome", *[F.when(F.col("outcome") == "ok", F.col(f"_read.{column}.{name}")).alias(name)
                                           for column, name in names])
