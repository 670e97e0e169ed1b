"""Text clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a line: ASCII spacing and line breaks, the
# information separators, NEL, and the Unicode space and line/paragraph
# separator characters.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

REPLACEMENT_CHAR = "\ufffd"


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing white space; nothing inside changes."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def strip_long_text(c: Column) -> Column:
    """The same for a column of texts of any length.

    Trimming the end of a text takes Spark eight times its size in memory, so
    the text is reversed and trimmed at its beginning, if there is a need.
    """
    white = F.lit(WHITE_SPACE)
    padded = F.contains(white, F.left(c, F.lit(1))) | F.contains(white, F.right(c, F.lit(1)))
    return F.when(padded, F.reverse(F.ltrim(F.reverse(F.ltrim(c, white)), white))).otherwise(c)


def drop_replacement_chars(c: Column) -> Column:
    """Remove every U+FFFD left where undecodable bytes were read."""
    return F.replace(c, F.lit(REPLACEMENT_CHAR), F.lit(""))
