"""Jobs on the structure of the price panel: peers, market betas, trading gaps and price spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import anomalies, peers
from tessera.operators import benchmark as bm
from tessera.sources import tables
from tessera.sources.workspace import checkpoint_root


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-month returns, computed once for the several uses that a job has for them."""
    checkpoint_root(spark)
    return peers.one_month_returns(tables.daily_prices(spark, data_dir)).checkpoint()


def _home_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return bm.series_months(tables.home_price_index(spark, data_dir), bm.ADJUSTED_CODE)


def peer_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tickers whose monthly returns move most like each ticker's."""
    return peers.peers(_returns(spark, data_dir))


def market_adjusted_housing_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each ticker moves with home prices once the market's movement is taken out."""
    return peers.market_betas(_returns(spark, data_dir), _home_prices(spark, data_dir))


def peer_group_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each ticker's peer group with home prices."""
    returns = _returns(spark, data_dir)
    return peers.group_correlations(returns, peers.peers(returns), _home_prices(spark, data_dir))


def find_trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a listed ticker has no prices while the market trades."""
    checkpoint_root(spark)
    return anomalies.trading_gaps(tables.daily_prices(spark, data_dir))


def flag_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes far off the price level around them, such as zeros and misplaced decimal points."""
    return anomalies.price_spikes(tables.daily_prices(spark, data_dir))
