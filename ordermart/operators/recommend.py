"""Product recommendations from who bought what.

A product's score for a customer is the logarithm of its share of buyers, plus how
much more often than by chance it was bought together with the products that the
customer has.  Pairs seen rarely are pulled towards chance.  How much the second part
counts is learned: of several weights, that which finds most of what customers newly
bought in the last months is taken.  Weight 0 recommends the most popular products, so
the learned scores are compared with those, and never do worse on the held-out orders.

What grows with the customers stays in Spark: one row per customer with a set of
products, counted and scored in blocks.  Tables of product by product are bounded by
the catalogue, which may have up to ``MOST_PRODUCTS`` products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.frames import literal_rows
from ordermart.operators.joins import fits_rows
from ordermart.workspace import materialize

MOST_PRODUCTS = 5000
#: Weights of the products bought together; 0 leaves the most popular products.
WEIGHTS = (0.0, 0.1, 0.3, 1.0)
#: Pairs by chance that are added to what was seen.
PRIOR_PAIRS = 200
HELD_OUT_DAYS = 90
#: Customers scored in one step.
_BLOCK = 4096


def _table(sets: pa.ListArray, products: int) -> np.ndarray:
    """One row per customer with 1 for each product in the customer's set."""
    sizes = sets.value_lengths().to_numpy(zero_copy_only=False)
    table = np.zeros((len(sets), products), np.float32)
    table[np.repeat(np.arange(len(sets)), sizes), sets.flatten().to_numpy(zero_copy_only=False)] = 1
    return table


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK):
            yield batch.slice(start, _BLOCK)


def customer_sets(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``customer_id`` with the numbers of all products it ``bought``, and those bought ``early``.

    ``purchases`` has ``customer_id``, ``sku`` and ``ordered_at``.  The last
    ``HELD_OUT_DAYS`` days are not early; an order without a time is.
    """
    last = purchases.agg(F.max("ordered_at")).first()[0]
    early = F.coalesce(F.col("ordered_at") < F.date_sub(F.lit(last), HELD_OUT_DAYS), F.lit(True))
    numbered = purchases.join(F.broadcast(catalogue), "sku").groupBy("customer_id", "number").agg(F.max(early).alias("early"))
    return numbered.groupBy("customer_id").agg(
        F.collect_set("number").alias("bought"), F.collect_set(F.when(F.col("early"), F.col("number"))).alias("early")
    )


def count_pairs(sets: DataFrame, column: str, products: int) -> np.ndarray:
    """For every two products the number of customers with both; a product with itself has all its buyers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((products, products))
        for block in _blocks(batches):
            table = _table(block.column(0), products)
            total += table.T @ table
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j], pa.int64())], names=["i", "j", "n"])

    pairs = sets.select(column).mapInArrow(count, "i int, j int, n long").groupBy("i", "j").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros((products, products))
    total[pairs["i"], pairs["j"]] = pairs["n"]
    return total


class Interest:
    """Scores of all products for blocks of customers."""

    def __init__(self, pairs: np.ndarray, customers: int):
        buyers = np.diag(pairs)
        self.popular = np.log((buyers + 0.5) / (customers + 1))
        chance = np.outer(buyers, buyers) / max(customers, 1)
        self.together = np.log((pairs + PRIOR_PAIRS) / (chance + PRIOR_PAIRS))
        np.fill_diagonal(self.together, 0)

    def best(self, table: np.ndarray, weight: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best products for each row of ``table`` that it lacks, with scores; -inf where there are fewer."""
        scores = self.popular + weight * (table @ self.together)
        scores = np.where(table > 0, -np.inf, scores)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return order, np.take_along_axis(scores, order, axis=1)


def compare_weights(sets: DataFrame, products: int, k: int) -> DataFrame:
    """For each weight, how many of the products that customers newly bought late were among their ``k`` recommended."""
    known = sets.where((F.size("early") > 0))
    interest = Interest(count_pairs(known, "early", products), known.count())

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, new = np.zeros(len(WEIGHTS), np.int64), 0
        for block in _blocks(batches):
            early, late = (_table(block.column(i), products) for i in (0, 1))
            late = late - early
            new += int(late.sum())
            for i, weight in enumerate(WEIGHTS):
                order, scores = interest.best(early, weight, k)
                found[i] += int((np.take_along_axis(late, order, axis=1) * np.isfinite(scores)).sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(WEIGHTS), pa.array(found), pa.array([new] * len(WEIGHTS), pa.int64())], names=["weight", "found", "new_products"]
        )

    tested = known.where(F.size("bought") > F.size("early")).select("early", "bought")
    return tested.mapInArrow(test, "weight double, found long, new_products long").groupBy("weight").agg(
        F.sum("found").alias("found"), F.sum("new_products").alias("new_products")
    )


def recommend_products(purchases: DataFrame, raw_products: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """The ``k`` best products that each customer has not bought, and the comparison that chose the weight.

    A customer who lacks fewer products gets those.  Products that nobody bought come
    last; equal scores rank by product id.
    """
    spark = purchases.sparkSession
    skus = raw_products.where(F.col("sku").isNotNull()).select("sku").distinct()
    if not fits_rows(skus, MOST_PRODUCTS):
        raise ValueError(f"recommendations need a catalogue of at most {MOST_PRODUCTS} products")
    catalogue = materialize(skus.select("sku", (F.row_number().over(Window.orderBy("sku")) - 1).alias("number")), "catalogue")
    names = np.array([row["sku"] for row in catalogue.orderBy("number").collect()], object)
    sets = materialize(customer_sets(purchases, catalogue), "customer_sets")

    tested = [tuple(row) for row in compare_weights(sets, len(names), k).orderBy("weight").collect()]
    weight = max(tested, key=lambda row: (row[1], -row[0]), default=(0.0,))[0]
    comparison = literal_rows(spark, "weight double, found long, new_products long, chosen boolean", [(*row, row[0] == weight) for row in tested])
    interest = Interest(count_pairs(sets, "bought", len(names)), sets.count())

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            order, scores = interest.best(_table(block.column(1), len(names)), weight, k)
            row, rank = np.nonzero(np.isfinite(scores))
            yield pa.RecordBatch.from_arrays(
                [
                    block.column(0).take(pa.array(row)), pa.array(rank + 1, pa.int32()),
                    pa.array(names[order[row, rank]], pa.string()), pa.array(scores[row, rank]),
                ],
                names=["customer_id", "rank", "product_id", "score"],
            )

    found = sets.select("customer_id", "bought").mapInArrow(recommend, "customer_id string, rank int, product_id string, score double")
    return found, comparison
