"""Reading station ids that trip files hold as text.

An id text is readable when, with outer spaces removed, it is a base-10
integer, or a decimal whose fraction is all zeros (``118`` or ``118.0``), and
its value fits a 32-bit integer.  Null, empty, ``NULL``, letters and non-zero
fractions are not readable.  Everything is a column expression, so the check
runs inside whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Optional sign and digits (captured), then an optional all-zero fraction.
ID_TEXT_PATTERN = r"^([+-]?[0-9]+)(\.0*)?$"


def station_id_value(text: Column | str) -> Column:
    """The id as an int, or null when the text is not a readable id.

    One anchored ``regexp_extract`` both validates the text and captures its
    integer part: text that does not match gives an empty capture, which
    ``try_cast`` turns into null, as it does for values beyond 64 bits.
    """
    trimmed = F.trim(F.col(text) if isinstance(text, str) else text)
    whole = F.regexp_extract(trimmed, ID_TEXT_PATTERN, 1).try_cast("bigint")
    return F.when(whole.between(INT32_MIN, INT32_MAX), whole.cast("int"))
