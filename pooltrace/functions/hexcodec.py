"""Decoding of ``0x`` hex quantities.

A quantity decodes only when it is ``0x`` (lower-case x) followed by one or
more hex digits of either case and nothing else, and the number fits a signed
64-bit (or, for the transaction type, 32-bit) integer.  Everything else gives
NULL, never an error and never a wrapped value, under ANSI mode too.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading zeros are dropped so that long zero-padded text still decodes; the
# remaining significant digits must fit 16 hex digits before range checking.
_HEX_DIGITS = r"^0x0*([0-9a-fA-F]{1,16})\z"
_HEX_SHAPE = r"^0x[0-9a-fA-F]+\z"

INT32_MAX = 2147483647


def decode_hex_long(c: Column) -> Column:
    """Hex text -> bigint; NULL for a missing prefix, bad digits or overflow."""
    digits = F.regexp_extract(c, _HEX_DIGITS, 1)
    unsigned = F.conv(F.nullif(digits, F.lit("")), 16, 10)
    return F.when(c.rlike(_HEX_SHAPE), unsigned.try_cast("bigint"))


def decode_hex_int(c: Column) -> Column:
    """Hex text -> int under the same rules, NULL above 2,147,483,647."""
    wide = decode_hex_long(c)
    return F.when(wide <= F.lit(INT32_MAX), wide.cast("int"))
