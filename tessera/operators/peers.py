"""How tickers move with each other, with the whole market, and as groups with home prices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.changes import with_previous
from tessera.operators.correlation import pearson_by_series
from tessera.operators.prices import filter_valid_prices, month_end_by_start, project_columns
from tessera.operators.quantiles import IQR_FACTOR, trim_outside_fences

K_PEERS = 10
MIN_COMMON_MONTHS = 100
MIN_MONTHS = 12
# Tickers on either side of a block whose correlations one task computes.
BLOCK_TICKERS = 512
# Shares of variance below this are rounding, not movement.
ROUNDING = 1e-12


def one_month_returns(prices: DataFrame) -> DataFrame:
    """Trimmed percent returns that span exactly one calendar month: ``ticker, month (date), return_pct``.

    The fences come from all returns; those from an earlier month than the one
    just before are left out afterwards.
    """
    month_end = month_end_by_start(filter_valid_prices(project_columns(prices)))
    steps = with_previous(month_end, ("price",), "series").where("prev_month is not null")
    returns = steps.select(
        F.col("series").alias("ticker"),
        "month",
        "prev_month",
        (F.try_divide(F.col("price") - F.col("prev_price"), F.col("prev_price")) * 100).alias("return_pct"),
    )
    kept = trim_outside_fences(returns, "return_pct", IQR_FACTOR)
    return kept.where(F.col("prev_month") == F.add_months("month", -1)).drop("prev_month")


def _flat(values: np.ndarray, known: np.ndarray, others: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For pairs (row, other row), whether the row has one value only in their common months."""
    return np.array([np.ptp(values[i][known[i] & others[j]]) == 0 for i, j in pairs], dtype=bool)


def common_correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common months of every row of ``x`` with every row of ``y``, and their correlation there.

    Missing months are NaN; so is the correlation of a flat row.
    """
    has_x, has_y = ~np.isnan(x), ~np.isnan(y)
    centred = []
    for values, has in ((x, has_x), (y, has_y)):
        mean = np.where(has, values, 0).sum(axis=1, keepdims=True) / np.maximum(has.sum(axis=1, keepdims=True), 1)
        centred.append(np.where(has, values - mean, 0))
    a, b = centred
    in_x, in_y = has_x.astype(float), has_y.astype(float)
    n = in_x @ in_y.T
    with np.errstate(invalid="ignore", divide="ignore"):
        mean_a, mean_b = a @ in_y.T / n, in_x @ b.T / n
        square_a, square_b = a**2 @ in_y.T / n, in_x @ (b**2).T / n
        var_a, var_b = square_a - mean_a**2, square_b - mean_b**2
        r = (a @ b.T / n - mean_a * mean_b) / np.sqrt(var_a * var_b)
    for doubtful, values, has, others, turn in (
        (var_a <= ROUNDING * square_a, x, has_x, has_y, 1),
        (var_b <= ROUNDING * square_b, y, has_y, has_x, -1),
    ):
        pairs = np.argwhere(doubtful & (n > 0))
        if len(pairs):
            r[tuple(pairs[_flat(values, has, others, pairs[:, ::turn])].T)] = np.nan
    return n.astype(np.int64), r


def _block_peers(k: int, min_months: int):
    """The best peers that each ticker of one block has in another."""

    def matrix(rows: pd.DataFrame, first: int, months: int) -> np.ndarray:
        out = np.full((len(rows), months), np.nan)
        for i, (at, values) in enumerate(zip(rows["months"], rows["returns"])):
            out[i, np.asarray(at) - first] = values
        return out

    def run(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(others):
            others = others.sort_values("ticker").reset_index(drop=True)
            spans = [np.asarray(m) for m in (*own["months"], *others["months"])]
            first = min(m.min() for m in spans)
            months = max(m.max() for m in spans) - first + 1
            n, r = common_correlations(matrix(own, first, months), matrix(others, first, months))
            names = others["ticker"].to_numpy()
            for i, ticker in enumerate(own["ticker"]):
                usable = np.flatnonzero((n[i] >= min_months) & np.isfinite(r[i]) & (names != ticker))
                for j in usable[np.argsort(-r[i][usable].round(12), kind="stable")[:k]]:
                    found.append((ticker, names[j], n[i, j], r[i, j]))
        return pd.DataFrame(found, columns=["ticker", "peer", "n_months", "correlation"])

    return run


def peers(returns: DataFrame, k: int = K_PEERS, min_months: int = MIN_COMMON_MONTHS) -> DataFrame:
    """The ``k`` other tickers whose returns correlate most with each ticker's: ``ticker, peer, rank, n_months, correlation``.

    Every two tickers with ``min_months`` common months count, unless one is flat
    there.  Tickers are dealt to blocks of about ``BLOCK_TICKERS``, and each pair of
    blocks is one task with matrix products, which returns its best ``k`` only.
    Ties go to the peer that sorts first.
    """
    number = F.year("month") * 12 + F.month("month")
    histories = returns.groupBy("ticker").agg(F.collect_list(F.struct(number.alias("at"), "return_pct")).alias("h")).select(
        "ticker", F.col("h.at").alias("months"), F.col("h.return_pct").alias("returns")
    )
    histories = histories.checkpoint()
    blocks = histories.count() // BLOCK_TICKERS + 1
    dealt = histories.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = dealt.select("ticker", "months", "returns", "block", every.alias("other_block"))
    others = dealt.select("ticker", "months", "returns", every.alias("block"), F.col("block").alias("other_block"))
    # New columns on both sides, or Spark could not tell them apart.
    sides = [side.toDF(*own.columns).groupBy("block", "other_block") for side in (own, others)]
    best = sides[0].cogroup(sides[1]).applyInPandas(
        _block_peers(k, min_months), "ticker string, peer string, n_months long, correlation double"
    )
    order = Window.partitionBy("ticker").orderBy(F.round("correlation", 12).desc(), "peer")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "ticker", "peer", "rank", "n_months", "correlation"
    )


def benchmark_changes(bench: DataFrame) -> DataFrame:
    """Percent change of a monthly series from the calendar month before: ``month, housing``."""
    before = bench.where("value <> 0").select(F.add_months("month", 1).alias("month"), F.col("value").alias("earlier"))
    return bench.join(before, "month").select("month", ((F.col("value") - F.col("earlier")) / F.col("earlier") * 100).alias("housing"))


def market_betas(returns: DataFrame, bench: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Least-squares fit of each ticker's returns to the market's and the benchmark's changes.

    The market of a ticker is the mean return of all others in a month.  The
    fit comes from variances and covariances, which Spark adds up per ticker in
    one pass.  Tickers with fewer than ``min_months`` months are left out, and so
    are those whose two explaining series are flat or follow from each other.
    """
    market = returns.groupBy("month").agg(F.sum("return_pct").alias("total"), F.count("*").alias("n")).where("n > 1")
    rows = returns.join(market, "month").join(benchmark_changes(bench), "month").select(
        "ticker", F.col("return_pct").alias("r"), ((F.col("total") - F.col("return_pct")) / (F.col("n") - 1)).alias("m"), F.col("housing").alias("h")
    )
    sums = rows.groupBy("ticker").agg(
        F.count("*").alias("n_months"),
        *[F.var_pop(c).alias(f"v{c}") for c in "rmh"],
        *[F.covar_pop(a, b).alias(f"{a}{b}") for a, b in ("rm", "rh", "mh")],
        *[(F.min(c) == F.max(c)).alias(f"flat_{c}") for c in "rmh"],
    )
    free = sums.withColumn("det", F.expr("vm * vh - mh * mh")).where(
        (F.col("n_months") >= min_months) & ~F.col("flat_m") & ~F.col("flat_h") & (F.col("det") > F.lit(ROUNDING) * F.col("vm") * F.col("vh"))
    )
    fit = free.withColumns({"b": F.expr("(rm * vh - rh * mh) / det"), "c": F.expr("(rh * vm - rm * mh) / det")})
    fit = fit.withColumn("rest", F.expr("vr - b * rm - c * rh"))
    perfect = F.col("flat_r") | (F.col("rest") <= F.lit(ROUNDING) * F.col("vr"))
    error = F.sqrt(F.col("rest") / (F.col("n_months") - 3) * F.col("vm") / F.col("det"))
    return fit.select(
        "ticker",
        "n_months",
        F.col("b").alias("market_beta"),
        F.col("c").alias("housing_beta"),
        F.when(~perfect, F.try_divide(F.col("c"), error)).alias("housing_t"),
        F.when(~F.col("flat_r"), 1 - F.try_divide(F.greatest("rest", F.lit(0.0)), F.col("vr"))).alias("r_squared"),
    )


def group_correlations(returns: DataFrame, peer_rows: DataFrame, bench: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Correlation of each ticker's peer group with the benchmark, beside the ticker's own.

    A group is a ticker and its peers; its return in a month is the mean of
    those that its members have, in months in which the ticker has one itself.
    """
    members = peer_rows.select("ticker", F.col("peer").alias("member"))
    members = members.union(members.select("ticker", F.col("ticker").alias("member")).distinct())
    sizes = members.groupBy("ticker").agg(F.count("*").alias("n_members"))
    of_members = members.join(returns.withColumnRenamed("ticker", "member"), "member")
    monthly = of_members.groupBy("ticker", "month").agg(
        F.avg("return_pct").alias("together"), F.max(F.when(F.col("member") == F.col("ticker"), F.col("return_pct"))).alias("own")
    )
    months = monthly.where("own is not null").join(benchmark_changes(bench), "month")
    pairs = months.select(
        "ticker", F.explode(F.array(F.struct(F.lit("group").alias("of"), F.col("together").alias("x")), F.struct(F.lit("own").alias("of"), F.col("own").alias("x")))).alias("s"), F.col("housing").alias("y")
    ).select("ticker", "s.of", "s.x", "y")
    r = pearson_by_series(pairs, ["ticker", "of"]).where(F.col("months_correlated") >= min_months)

    def of(kind: str):
        return F.max(F.when(F.col("of") == kind, F.col("pearson_correlation"))).alias(f"{kind}_correlation")

    found = r.groupBy("ticker").agg(F.max("months_correlated").alias("n_months"), of("group"), of("own"))
    return found.join(sizes, "ticker").select("ticker", "n_members", "n_months", "group_correlation", "own_correlation")
