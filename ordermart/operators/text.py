"""Customer name matching that ignores case, spacing and Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_name(name: str | None) -> str | None:
    """NFKC, then full case folding, then trimmed and single-spaced."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


def normalized_name(col):
    """Vectorised ``normalize_name`` over a string column.

    The function is built here so that it travels to the Python workers by
    value and needs nothing of this package installed there.
    """

    def normalize(names: pd.Series) -> pd.Series:
        return names.map(
            lambda s: " ".join(unicodedata.normalize("NFKC", s).casefold().split()), na_action="ignore"
        )

    return F.pandas_udf(normalize, "string")(col)


def customer_name_duplicates(raw_customers: DataFrame) -> DataFrame:
    """Normalised names carried by two or more distinct customer ids, with those ids."""
    named = (
        raw_customers.where(F.col("name").isNotNull() & F.col("id").isNotNull())
        .select("id", "name")
        .distinct()
        .select("id", normalized_name("name").alias("normalized_name"))
        .where(F.col("normalized_name") != "")
        .distinct()
    )
    return (
        named.groupBy("normalized_name")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
    )
