"""Parse numbers from string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from lauter.functions.columns import ColumnOrName, as_column

_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf|infinity)\s*\z"
)


def parse_number(text: ColumnOrName) -> Column:
    """Parse text as a double, returning null unless it is a decimal number, NaN or Infinity.

    A sign, an exponent and surrounding whitespace are allowed. A plain cast would also accept Java
    literals such as ``12d`` or ``0x1p3``, which are typos in listing data.
    """
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
