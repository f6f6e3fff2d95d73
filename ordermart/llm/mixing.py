"""Mix sources to target weights, as a minimum-cost flow.

A document may belong to several sources.  Documents with the same set of
sources form one pattern, so the flow network has a node for each pattern and
each source, however many documents there are:

* a pattern supplies its tokens once for free and a second time at a cost, so
  documents repeat only where their sources need more than one pass;
* every pattern leads to each of its sources, and each source takes its quota.

The flow says how many tokens of a pattern each source gets.  They are laid end
to end over the pattern's documents in seeded order: a copy of a document is
taken if its middle lies inside the flow, for the source it lies in.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.workspace import materialize

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix relative to all documents.
SHARE = 1.5
#: Times that a document may be used.
PASSES = 2

_BIN_BITS = 12


def source_targets(sizes: dict[str | None, int], share: float = SHARE, passes: int = PASSES) -> dict[str | None, float]:
    """Tokens wanted from each source.

    Sources share the mix by weight.  None gets more than ``passes`` times its
    size; what it would get beyond that is shared among the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: WEIGHTS[i % len(WEIGHTS)] for i, name in enumerate(names)}
    left, open_names, targets = share * sum(sizes.values()), names, {}
    while open_names:
        unit = left / sum(weights[name] for name in open_names)
        full = [name for name in open_names if unit * weights[name] > passes * sizes[name]]
        if not full:
            return targets | {name: unit * weights[name] for name in open_names}
        targets |= {name: float(passes * sizes[name]) for name in full}
        left -= sum(targets[name] for name in full)
        open_names = [name for name in open_names if name not in targets]
    return targets


def route(supply: dict[tuple, int], quotas: dict[str | None, int], passes: int = PASSES) -> dict[tuple, dict[str | None, int]]:
    """Cheapest flow from patterns (tuples of sources) to quotas: tokens by pattern and source.

    Later passes cost more, so each is opened only when no path is left
    through the earlier ones.
    """
    flow = {pattern: dict.fromkeys(pattern, 0) for pattern in supply}
    members: dict[str | None, list[tuple]] = {}
    for pattern in supply:
        for source in pattern:
            members.setdefault(source, []).append(pattern)
    spare, wanted = dict.fromkeys(supply, 0), dict(quotas)
    for _ in range(passes):
        for pattern, size in supply.items():
            spare[pattern] += size
        for start in supply:
            while spare[start] and (path := _path(start, flow, members, wanted)):
                # The path goes pattern, source, pattern, source, and so on.
                returned = [flow[path[i + 1]][path[i]] for i in range(1, len(path) - 1, 2)]
                amount = min(spare[start], wanted[path[-1]], *returned)
                for i in range(0, len(path), 2):
                    flow[path[i]][path[i + 1]] += amount
                    if i:
                        flow[path[i]][path[i - 1]] -= amount
                spare[start] -= amount
                wanted[path[-1]] -= amount
    return flow


def _path(start: tuple, flow: dict, members: dict, wanted: dict) -> list | None:
    """Shortest way from a pattern to a source that wants more, moving other patterns' tokens if need be."""
    came, queue = {("p", start): None}, deque([("p", start)])
    while queue:
        node = queue.popleft()
        kind, value = node
        if kind == "s" and wanted.get(value, 0) > 0:
            path = []
            while node:
                path.append(node[1])
                node = came[node]
            return path[::-1]
        after = [("s", s) for s in value] if kind == "p" else [("p", p) for p in members[value] if flow[p][value] > 0]
        for other in after:
            if other not in came:
                came[other] = node
                queue.append(other)
    return None


def mix(docs: DataFrame, sources: str, size: str, key: str, seed: int = 0, out: str = "copies") -> DataFrame:
    """``docs`` with ``out``, an array with the source of each copy that the mix takes (none, one or two).

    ``sources`` is the array of a document's sources, ``size`` its tokens (not
    NULL).  ``docs`` is read twice.  The same rows and seed give the same mix.
    """
    rank = F.xxhash64(F.lit(seed), F.col(key))
    placed = docs.withColumn("__set", F.array_sort(F.array_distinct(sources))).withColumn("__rank", rank)
    placed = placed.withColumn("__bin", F.shiftrightunsigned("__rank", 64 - _BIN_BITS))
    bins = materialize(placed.groupBy("__set", "__bin").agg(F.sum(size).alias("n")), "mix_bins")
    supply = {tuple(row["__set"]): row["n"] for row in bins.groupBy("__set").agg(F.sum("n").alias("n")).collect()}
    # A document counts in full for each of its sources.
    sizes: dict[str | None, int] = {}
    for pattern, n in supply.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + n
    targets = source_targets(sizes)
    flow = route(supply, {source: round(target) for source, target in targets.items()})

    # Where each document begins in its pattern's seeded order: bins first, then rows within a bin.
    ahead = Window.partitionBy("__set").orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = bins.select("__set", "__bin", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("__start"))
    starts = materialize(starts.withColumnsRenamed({"__set": "__own", "__bin": "__at"}), "mix_starts")
    within = Window.partitionBy("__set", "__bin").orderBy("__rank", size).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("__before", F.coalesce(F.sum(size).over(within), F.lit(0)))
    placed = placed.join(starts, (F.col("__set") == F.col("__own")) & (F.col("__bin") == F.col("__at")))

    rows = []
    for pattern, shares in flow.items():
        end = 0
        for source in pattern:
            rows.append((list(pattern), source, end, end + shares[source], supply[pattern]))
            end += shares[source]
    schema = "__of array<string>, source string, begins long, ends long, lap long"
    shares = docs.sparkSession.createDataFrame(rows, schema).groupBy("__of").agg(
        F.max("lap").alias("__lap"), F.sort_array(F.collect_list(F.struct("begins", "ends", "source"))).alias("__shares")
    )
    shares = materialize(shares, "mix_shares")
    middle = F.col("__start") + F.col("__before") + F.col(size) / 2
    copies = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.lit(PASSES - 1)),
            lambda lap: F.transform(
                F.filter(
                    "__shares",
                    lambda s: (lap * F.col("__lap") + middle >= s["begins"]) & (lap * F.col("__lap") + middle < s["ends"]),
                ),
                lambda s: s["source"],
            ),
        )
    )
    return placed.join(shares, F.col("__set") == F.col("__of")).select(*docs.columns, copies.alias(out))


def word_count(text: str):
    """Words between ASCII white space; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet")
    docs = materialize(docs.select("doc_id", "source", word_count("text").alias("size")), "mix_sizes")
    mixed = mix(docs.withColumn("sources", F.array("source")), "sources", "size", "doc_id")
    sizes = {row["source"]: row["n"] for row in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    rows = [(source, sizes[source], target) for source, target in source_targets(sizes).items()]
    targets = materialize(spark.createDataFrame(rows, "name string, source_size long, target double"), "mix_targets")
    return mixed.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"), "source"
    )


def draw_mix(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """The documents of the mix; one that is used twice has two rows."""
    renamed = docs.select(*[F.col(name).alias(f"c{i}") for i, name in enumerate(docs.columns)])
    source, text, key = (f"c{docs.columns.index(name)}" for name in ("source", "text", "doc_id"))
    sized = renamed.withColumn("sources", F.array(source)).withColumn("size", word_count(text))
    copies = mix(sized, "sources", "size", key).withColumn("copy", F.explode("copies"))
    return copies.select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(docs.columns)])
