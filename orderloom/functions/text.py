"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import as_column

# Characters with the Unicode White_Space property. Spark's built-in `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def stripped(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    text = as_column(text)
    # Fast path: most values start and end with visible ASCII, and this check takes a third of the time of `btrim`.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(
        F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))
    )


def wrap_in_brackets(text: Column | str) -> Column:
    """Wrap text in square brackets to make surrounding whitespace visible. Nulls are preserved."""
    return F.concat(F.lit("["), text, F.lit("]"))
