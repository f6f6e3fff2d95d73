"""Deterministic hashed keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stand-in for a NULL part of a surrogate key, so that (a, NULL) and
#: (NULL, a) hash differently and no part is silently dropped.
SURROGATE_NULL = "_surrogate_key_null_"


def surrogate_key(*cols: "Column | str") -> Column:
    """Lower-case hex MD5 of the parts as strings joined by ``-``.

    ``surrogate_key("a", "b")`` over the values 'a' and 'b' gives
    ``8ca2ed590cf2ea2404f2e67641bcdf50``.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(SURROGATE_NULL))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
