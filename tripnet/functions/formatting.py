"""Text forms of stations, scores and report sentences.

Labels join a station's name, latitude and longitude with commas, unquoted,
showing a missing value as ``null``; a comma inside a name therefore adds a
field, as in the published exports.  Doubles print in their shortest
round-trip form (``1.0``, ``0.6666666666666666``, ``6.6E-4``), which is what
casting a double to a string gives on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_STATION_LABEL = "Missing Station"

# Report sentences, one per ranking kind; the label comes first.
PAGERANK_SENTENCE = "{label} has a pagerank of {score}"
INBOUND_SENTENCE = "{label} has {n} in degrees."
OUTBOUND_SENTENCE = "{label} has {n} out degrees."
SINK_SENTENCE = "{label} has a in/out degree ratio of {ratio}"
SOURCE_SENTENCE = "{label} has a out/in degree ratio of {ratio}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def station_label(name: Column | str, latitude: Column | str, longitude: Column | str) -> Column:
    """``name,latitude,longitude`` with nulls shown as ``null``."""
    return F.format_string("%s,%s,%s", _col(name), _col(latitude), _col(longitude))


def double_text(value: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double.

    Laid out as the JVM prints doubles: plain with at least one fractional
    digit from 0.001 up to 10^7 (``1.0``, ``0.6666666666666666``), otherwise
    one leading digit and an exponent (``6.6E-4``, ``1.0E7``).  The digits
    are the fewest significant digits (1 to 17) whose decimal parses back to
    the same double, found with column expressions only.
    """
    x = _col(value).cast("double")
    candidates = F.array(*[F.format_string(f"%.{p}e", x) for p in range(17)])
    shortest = F.get(F.filter(candidates, lambda c: c.try_cast("double") == x), 0)
    text = F.get(F.transform(F.array(shortest), lambda s: _jvm_layout(s, x)), 0)
    special = F.isnan(x) | (F.abs(x) == float("inf")) | (x == 0)
    return F.when(special, x.cast("string")).otherwise(text)


def _or_zero(text: Column) -> Column:
    return F.when(text == "", F.lit("0")).otherwise(text)


def _jvm_layout(shortest: Column, x: Column) -> Column:
    """Lay out ``d.ddde±XX`` digits the way the JVM prints a double."""
    exponent = F.substring_index(shortest, "e", -1).cast("int")
    mantissa = F.regexp_replace(F.substring_index(shortest, "e", 1), "^-", "")
    digits = _or_zero(F.regexp_replace(F.regexp_replace(mantissa, "[.]", ""), "0+$", ""))
    n = F.length(digits)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    scientific = F.concat(
        sign, F.substring(digits, 1, 1), F.lit("."), _or_zero(F.substring(digits, F.lit(2), n)),
        F.lit("E"), exponent.cast("string"),
    )
    padded = F.rpad(digits, F.greatest(exponent + 1, n), "0")
    plain_large = F.concat(
        sign, F.substring(padded, F.lit(1), exponent + 1), F.lit("."),
        _or_zero(F.substring(padded, exponent + 2, n)),
    )
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    plain = F.when(exponent >= 0, plain_large).otherwise(plain_small)
    return F.when((F.abs(x) >= 1e-3) & (F.abs(x) < 1e7), plain).otherwise(scientific)


def rank_score(rank: Column | str) -> Column:
    """Rank times 100, truncated toward zero, as an int."""
    return (_col(rank) * F.lit(100)).cast("int")


def sentence(template: str, label: Column, value: Column) -> Column:
    """Fill one of the report templates with a label and a value's text."""
    head, _, tail = template.partition("{label}")
    slot = next(s for s in ("{score}", "{n}", "{ratio}") if s in tail)
    middle, _, end = tail.partition(slot)
    return F.concat(F.lit(head), label, F.lit(middle), value.cast("string"), F.lit(end))


def export_line(label: Column, value: Column) -> Column:
    """``label,value`` as written in the headerless ranking exports."""
    return F.concat(label, F.lit(","), value.cast("string"))
