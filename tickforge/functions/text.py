"""String helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space (space, tab, no-break space, ideographic space, ...).
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_space(c) -> Column:
    """Remove Unicode white space at both ends (``trim`` removes only U+0020)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")
