"""Avro's binary encoding as column expressions, for the few types that topic messages use."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _byte(value: Column) -> Column:
    return F.unhex(F.lpad(F.hex(value.cast("bigint")), 2, "0"))


def length_prefix(size: Column) -> Column:
    """A count that isn't negative as a zigzag variable-length integer: seven bits a byte, lowest first."""
    doubled = size.cast("bigint") * 2

    def group(k: int) -> Column:
        rest = F.shiftright(doubled, 7 * k)
        bits = rest.bitwiseAND(F.lit(0x7F))
        return F.when(rest > 0x7F, _byte(bits + 0x80)).when((rest > 0) | F.lit(k == 0), _byte(bits)).otherwise(F.lit(b""))

    return F.concat(*(group(k) for k in range(5)))  # a text has fewer than 2**31 bytes


def string(text: Column) -> Column:
    """A text's length in bytes and its UTF-8 bytes; null is the empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(length_prefix(F.octet_length(text)), text.cast("binary"))


def float_bits(value: Column) -> Column:
    """The 32 bits of a finite float that isn't negative, as a whole number."""
    number = value.cast("double")
    guess = F.floor(F.log2(number))
    # The logarithm may be off by a rounding step right beside a power of two.
    power = F.greatest(F.lit(-126), guess + F.when(F.pow(F.lit(2.0), guess) > number, -1)
                       .when(F.pow(F.lit(2.0), guess + 1) <= number, 1).otherwise(0))
    steps = (number / F.pow(F.lit(2.0), power - 23)).cast("bigint")  # 2**23 of them reach the next power of two
    return F.when(number == 0, F.lit(0)).otherwise(steps + (power + 126) * 2**23).cast("bigint")


def float32(value: Column) -> Column:
    """A finite float that isn't negative in four bytes, lowest first."""
    bits = float_bits(value)
    return reduce(F.concat, (_byte(F.shiftright(bits, 8 * k).bitwiseAND(F.lit(0xFF))) for k in range(4)))


def header(schema_id: int) -> bytes:
    """How a message begins: a zero byte and the schema's registry number in four bytes, highest first."""
    return b"\x00" + schema_id.to_bytes(4, "big")


def framed(schema_id: int, *fields: Column) -> Column:
    """A message: its header and the fields."""
    return F.concat(F.lit(header(schema_id)), *fields)


def _size_in(prefix: Column) -> Column:
    """The count that a variable-length integer, given as hexadecimal digits, stands for; null if it is negative or missing."""
    groups = (F.coalesce(F.conv(F.substring(prefix, 2 * k + 1, 2), 16, 10).cast("bigint"), F.lit(0)).bitwiseAND(F.lit(0x7F))
              * F.lit(1 << 7 * k) for k in range(5))
    number = reduce(lambda a, b: a + b, groups)
    return F.when((prefix != "") & (number % 2 == 0), F.shiftright(number, 1))


def with_strings(rows: DataFrame, body: str, names: Sequence[str]) -> DataFrame:
    """``rows`` with the texts held by the binary column ``body``, in columns ``names``.

    ``whole`` is true if the body is exactly these texts; otherwise the texts mean nothing.
    """
    rows = rows.withColumn("_at", F.lit(1))
    for name in names:
        rows = (rows.withColumn("_prefix", F.regexp_extract(F.hex(F.substring(body, F.col("_at"), F.lit(5))), "^(?:[89A-F].)*[0-7].", 0))
                .withColumn("_size", _size_in(F.col("_prefix")))
                .withColumn("_size", F.when(F.col("_size") <= F.octet_length(body), F.col("_size")).cast("int"))
                .withColumn("_from", F.col("_at") + F.shiftright(F.length("_prefix"), 1))
                .withColumn(name, F.substring(body, F.col("_from"), F.col("_size")).cast("string"))
                .withColumn("_at", F.col("_from") + F.col("_size")))
    readable = reduce(lambda a, b: a & b, (F.is_valid_utf8(F.col(name)) for name in names))
    whole = F.coalesce((F.col("_at") == F.octet_length(body) + 1) & readable, F.lit(False))
    return rows.withColumn("whole", whole).drop("_at", "_prefix", "_size", "_from")
