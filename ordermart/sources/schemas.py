"""Declared schemas of the six raw exports.

Nothing is inferred: every reader passes one of these, so a changed export
fails loudly instead of silently changing types.  Money is integer cents,
timestamps carry no zone (local shop time), identifiers are strings.
"""

from pyspark.sql import types as T

_S, _L, _B = T.StringType(), T.LongType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS = {
    "raw_customers": _struct(("id", _S), ("name", _S)),
    "raw_stores": _struct(
        ("id", _S), ("name", _S), ("opened_at", _TS), ("tax_rate", T.DecimalType(6, 4))
    ),
    "raw_products": _struct(
        ("sku", _S), ("name", _S), ("type", _S), ("price", _L), ("description", _S)
    ),
    "raw_supplies": _struct(
        ("id", _S), ("name", _S), ("cost", _L), ("perishable", _B), ("sku", _S)
    ),
    "raw_orders": _struct(
        ("id", _S),
        ("customer", _S),
        ("ordered_at", _TS),
        ("store_id", _S),
        ("subtotal", _L),
        ("tax_paid", _L),
        ("order_total", _L),
        ("loaded_at", _TS),
    ),
    "raw_items": _struct(("id", _S), ("order_id", _S), ("sku", _S), ("loaded_at", _TS)),
}


def raw_schema(table: str) -> T.StructType:
    """Declared schema of one raw table."""
    try:
        return RAW_SCHEMAS[table]
    except KeyError:
        raise ValueError(f"unknown raw table {table!r}; expected one of {sorted(RAW_SCHEMAS)}") from None
