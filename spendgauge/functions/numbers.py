"""Reading measure text as numbers.

Report measures arrive as CSV text: plain or E-notation decimals, sometimes
padded with spaces, and sometimes empty or junk (``abc``, ``NaN``, ``1,5``,
``Infinity``).  ``number`` turns such text into an exact decimal, rounded half
up to ten places; everything that is not a decimal becomes NULL, so it is
skipped by sums and fails every comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ten fractional digits, eighteen integral ones: wide enough for any cost line
# and exact under addition (sums widen to decimal(38,10)).
NUMBER_TYPE = "decimal(28,10)"


def number(c: Column | str) -> Column:
    """Exact decimal of measure text, or NULL when the text is not a decimal.

    Outer spaces are removed first.  Spark's decimal cast accepts plain and
    E notation, rounds half up to the scale and rejects NaN and infinities,
    which is exactly the rule wanted; ``try_cast`` makes junk NULL under ANSI
    mode instead of failing the job.  The cast would also take tabs, line ends
    and digits of other scripts, so text with any other character than those of
    a decimal is ruled out first.  The expression stays inside generated
    code, with no Python in the hot path.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.trim(col)
    return F.when(~text.rlike(r"[^0-9eE.+\-]"), text).try_cast(NUMBER_TYPE)


def positive(c: Column) -> Column:
    """``c`` when it is above zero, else NULL (for conditional sums)."""
    return F.when(c > 0, c)
