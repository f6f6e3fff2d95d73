"""Sketches, components, baskets and name matching against brute force."""

import math
import os
import unicodedata

import pyarrow.parquet as pq


def _raw(raw_dir, table):
    return pq.read_table(os.path.join(raw_dir, f"{table}.parquet")).to_pylist()


def _current(raw_dir):
    best = {}
    for r in _raw(raw_dir, "raw_orders"):
        if r["id"] not in best or r["loaded_at"] > best[r["id"]]["loaded_at"]:
            best[r["id"]] = r
    return list(best.values())


def test_name_normalisation_ignores_case_spacing_and_form(spark):
    from ordermart.operators.text import normalize_name

    # made-up names for the test
    assert normalize_name("  ANNA   Lí ") == normalize_name("anna lí")
    assert normalize_name("Straße") == normalize_name("STRASSE")
