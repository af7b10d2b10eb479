"""What each of several document filters removes, in every order that they could run in.

A filter pipeline is a path through the subsets of its filters: it starts at
the empty set and adds one filter at a time.  What a filter removes depends only
on which filters ran before it, not on their order, so one edge of this lattice
serves all orders that pass it.  Forward and backward counts say how many orders
reach a state and leave it; their product weighs an edge in a filter's Shapley
value, and every order reads its steps from the same edges.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.workspace import stored

COUNTS = ("documents", "good", "toxic")


def text_failures(text: str) -> dict[str, Column]:
    """Filters that look at one text alone, each with its condition for failing.

    A: under 50 words.  B: fewer than 65 in 100 words are distinct.  C: over 5
    in 100 characters are A to Z.  D: holds one of ``#$%&*|``.  Words are runs
    of other than ASCII white space; a null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.octet_length(whole) - F.octet_length(F.regexp_replace(whole, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": capitals * 100 > F.char_length(whole) * 5,
        "D": whole.rlike("[#$%&*|]"),
    }


def later_copies(rows: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """``rows`` with a column ``copy``: whether a row with a smaller id has the same digest.

    The first row of each digest is found by an aggregate and joined back on its
    id as well, so a digest that very many rows share never meets in one task.
    """
    firsts = rows.groupBy(F.col(digest_col).alias("first_digest")).agg(F.min(id_col).alias("first_id"))
    first = (F.col(id_col) == F.col("first_id")) & (F.col(digest_col) == F.col("first_digest"))
    copy = F.col("first_id").isNull() & F.col(id_col).isNotNull()
    return rows.join(firsts, first, "left").withColumn("copy", copy).drop("first_id", "first_digest")


@cache
def orders_into(state: frozenset[str]) -> int:
    """In how many orders the filters of ``state`` can run, counted forward from the empty set."""
    return sum(orders_into(state - {last}) for last in state) if state else 1


@cache
def orders_onward(state: frozenset[str], filters: frozenset[str]) -> int:
    """In how many orders the other ``filters`` can follow ``state``, counted backward from the full set."""
    return sum(orders_onward(state | {following}, filters) for following in filters - state) if state != filters else 1


def lattice_edges(filters: str) -> list[tuple[str, str, int]]:
    """Every edge: the filters that ran before (in the order of ``filters``), the next one, and the orders that pass it."""
    found = []
    for mask in range(1 << len(filters)):
        before = frozenset(f for k, f in enumerate(filters) if mask >> k & 1)
        for following in filters:
            if following not in before:
                passing = orders_into(before) * orders_onward(before | {following}, frozenset(filters))
                found.append(("".join(f for f in filters if f in before), following, passing))
    return found


def audit_filters(failures: DataFrame, filters: str) -> DataFrame:
    """Step-by-step effects of all orders of ``filters``, for each part of a collection.

    ``failures`` has one row per group of alike documents: ``part``, ``failed``
    (the letters of the filters they fail, in the order of ``filters``) and the
    numbers ``documents``, ``good`` and ``toxic``.  Returns ``part``,
    ``filter_order``, ``step`` (from 1) and what that step's filter does there:
    ``kept``, ``removed``, ``redundant`` (it fails them, an earlier filter
    removed them), ``unique_fails`` (no other filter fails them), ``good_lost``,
    ``toxic_lost`` and ``shapley``, what it removes summed over all orders.
    Every part has all orders and steps; no rows give no parts.
    """
    spark = failures.sparkSession
    edges = lattice_edges(filters)
    subsets = ["".join(f for k, f in enumerate(filters) if mask >> k & 1) for mask in range(1 << len(filters))]
    effects = spark.createDataFrame(
        [
            (failed, before, following, passing, not set(failed) & {*before, following}, following in failed, bool(set(failed) & set(before)), failed == following)
            for failed in subsets
            for before, following, passing in edges
        ],
        "failed string, before string, following string, passing long, passes boolean, fails boolean, gone boolean, alone boolean",
    )
    steps = spark.createDataFrame(
        [
            ("".join(order), k + 1, "".join(f for f in filters if f in order[:k]), order[k])
            for order in permutations(filters)
            for k in range(len(filters))
        ],
        "filter_order string, step int, before string, following string",
    )

    def total(number: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(number)).otherwise(0))

    here = F.col("fails") & ~F.col("gone")
    counts = failures.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS])
    on_edges = (
        counts.join(F.broadcast(effects), "failed")
        .groupBy("part", "before", "following", "passing")
        .agg(
            total("documents", F.col("passes")).alias("kept"),
            total("documents", here).alias("removed"),
            total("documents", F.col("fails") & F.col("gone")).alias("redundant"),
            total("documents", F.col("alone")).alias("unique_fails"),
            total("good", here).alias("good_lost"),
            total("toxic", here).alias("toxic_lost"),
        )
    )
    shapley = on_edges.groupBy("part", "following").agg(F.sum(F.col("removed") * F.col("passing")).alias("shapley"))
    return (
        on_edges.join(shapley, ["part", "following"])
        .join(F.broadcast(steps), ["before", "following"])
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )


def document_failures(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """Count documents by part and by the filters that they fail: A to D of :func:`text_failures`, and E.

    E fails documents whose text a document with a smaller id has too.  Null
    texts are empty, null parts are the empty string.  Rows that repeat an id
    with one text are no copies of each other; rows without an id are never
    copies.  ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document is
    good or toxic if any of its rows there says 1.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(part_col).alias("part"), F.col(text_col).alias("text"))
    judged = rows.select(
        "id",
        F.coalesce("part", F.lit("")).alias("part"),
        F.concat(*[F.when(fails, name).otherwise("") for name, fails in text_failures("text").items()]).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    return (
        later_copies(stored(judged, "judged_documents"), "id", "digest")
        .join(known, "id", "left")
        .groupBy("part", F.concat("failed", F.when(F.col("copy"), "E").otherwise("")).alias("failed"))
        .agg(F.count("*").alias("documents"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    )
