"""Keeping only the events of active advertisers.

The active list is matched exactly (case and spaces count) with a semi join,
so a repeated id never multiplies rows.  The list's size is checked once:
a list within ``broadcast_max_ids`` rows is broadcast, which filters the logs
before anything shuffles; a longer one is joined by shuffle, and callers
aggregate first so that only per-key totals travel to the join (adaptive
execution then splits a hot advertiser's partition if one appears).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A list is broadcast when it has at most this many ids and this many bytes
# of id text: small enough for every executor to hold as a hash table.
DEFAULT_BROADCAST_MAX_IDS = 2_000_000
DEFAULT_BROADCAST_MAX_BYTES = 128 * 1024 * 1024


class ActiveAdvertisers:
    """The active-advertiser list, with the join strategy chosen by its size."""

    def __init__(self, ids: DataFrame, broadcast_max_ids: int = DEFAULT_BROADCAST_MAX_IDS,
                 broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES):
        self.ids = ids.select("advertiser_id").where(F.col("advertiser_id").isNotNull())
        self.broadcast_max_ids = broadcast_max_ids
        self.broadcast_max_bytes = broadcast_max_bytes
        self._small: bool | None = None

    @property
    def small(self) -> bool:
        """Whether the list fits both broadcast bounds.  Checked once, by one
        job that never reads more than ``broadcast_max_ids + 1`` ids."""
        if self._small is None:
            bound = self.broadcast_max_ids
            n, size = self.ids.limit(bound + 1).agg(
                F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("advertiser_id")), F.lit(0))).first()
            self._small = n <= bound and size <= self.broadcast_max_bytes
        return self._small

    def _side(self) -> DataFrame:
        return F.broadcast(self.ids) if self.small else self.ids

    def keep(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose advertiser is listed, columns in their order."""
        return df.join(self._side(), "advertiser_id", "left_semi").select(*df.columns)

    def drop(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose advertiser is not listed (null ids included)."""
        return df.join(self._side(), "advertiser_id", "left_anti").select(*df.columns)

    def distinct_ids(self) -> DataFrame:
        """Each listed id once."""
        return self.ids.distinct()

    def flag(self, df: DataFrame, name: str = "is_active") -> DataFrame:
        """``df`` with a boolean column telling whether its advertiser is
        listed.  ``df`` should hold each advertiser once (it is joined to the
        distinct list, so its rows are never multiplied)."""
        listed = self.distinct_ids().withColumn(name, F.lit(True))
        if self.small:
            listed = F.broadcast(listed)
        return (df.join(listed, "advertiser_id", "left")
                .withColumn(name, F.coalesce(F.col(name), F.lit(False))))

    def then_aggregate(self, df: DataFrame,
                       aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``aggregate`` over the active rows of ``df``.

        ``aggregate`` must keep ``advertiser_id`` as a grouping key, so the
        filter and the aggregate commute: a small list filters first (no
        shuffle before the partial aggregate), a large one joins the much
        smaller aggregate instead of the raw rows.
        """
        if self.small:
            return aggregate(self.keep(df))
        return self.keep(aggregate(df))
