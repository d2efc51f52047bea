"""Incrementally update the previous-day demand feature from out-of-order reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.joins import build_range_filter, lookup_join
from modelyard.operators.missing import nans_to_null
from modelyard.plans.demand.series import (
    STORE_DAY,
    previous_day_value,
    get_latest_reports,
)
from modelyard.schemas import STORE_DEMAND
from modelyard.streaming.runner import read_stream, run_stream
from modelyard.streaming.sinks import MergedTable, merge_latest
from modelyard.workspace import output_folder, staged

_REPORT_SCHEMA = "store_id bigint, sale_date date, report_id bigint, demand double"
_LAG_SCHEMA = f"{_REPORT_SCHEMA}, previous_date date, previous_days_demand double, batch_id bigint"


class DemandLags:
    """Maintains the lag feature table, sorted by store, and each store's last reported day.

    An in-order report needs only that last day. History is read only for stores with
    late-arriving reports, starting from the date of the late report.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        latest_by_day = merge_latest(STORE_DAY, ["batch_id"])
        self.features = MergedTable(
            spark, f"{folder}/demand_lags", _LAG_SCHEMA, latest_by_day, STORE_DAY
        )
        latest_by_store = merge_latest(["store_id"], ["sale_date", "report_id"])
        self.last_days = MergedTable(
            spark, f"{folder}/last_days", _REPORT_SCHEMA, latest_by_store, ["store_id"]
        )

    def process(self, reports: DataFrame, batch_id: int) -> None:
        """Upsert a batch of reports and update the lag features of the rows that follow them."""
        new_days = reports.withColumn("is_new", F.lit(True))
        if batch_id:
            with staged(self._stores_of(reports, batch_id)) as stores:
                self._update(new_days, self._neighbours(stores, batch_id), batch_id)
        else:
            self._update(new_days, self.features.changes(batch_id), batch_id)
        self.last_days.add(reports, batch_id)

    def _update(
        self, new_days: DataFrame, stored_days: DataFrame, batch_id: int
    ) -> None:
        lags = {
            "previous_date": previous_day_value("sale_date"),
            "previous_days_demand": previous_day_value("demand"),
        }
        is_changed = F.col("is_new") | (F.struct(*lags) != F.struct(*lags.values()))
        latest = get_latest_reports(
            new_days.unionByName(stored_days, allowMissingColumns=True)
        )
        changed = latest.withColumns({"is_changed": is_changed, **lags}).filter(
            "is_changed"
        )
        self.features.add(changed.withColumn("batch_id", F.lit(batch_id)), batch_id)

    def _stores_of(self, reports: DataFrame, batch_id: int) -> DataFrame:
        """Return the last stored day and ``earliest`` new date per existing store in a batch."""
        earliest_dates = reports.groupBy("store_id").agg(
            F.min("sale_date").alias("earliest")
        )
        last_days = self.last_days.read(
            batch_id, build_range_filter(reports, "store_id")
        )
        return last_days.join(earliest_dates, "store_id")

    def _neighbours(self, stores: DataFrame, batch_id: int) -> DataFrame:
        """Return each store's history from its earliest new date onward, plus the preceding row.

        The preceding row is rebuilt from the lag columns of the first affected row. If no rows are
        affected, it is the store's last stored day.
        """
        sale_date = F.col("sale_date")
        earliest = F.col("earliest")
        late_stores = stores.filter(sale_date >= earliest).select(
            "store_id", "earliest"
        )
        (min_day,) = late_stores.agg(F.min(F.unix_date(earliest))).first()
        in_range = build_range_filter(late_stores, "store_id") & (
            sale_date >= F.date_from_unix_date(F.lit(min_day))
        )
        history = self.features.changes(batch_id).filter(in_range)
        affected = self.features.merge(
            lookup_join(history, late_stores, ["store_id"]).filter(
                sale_date >= earliest
            )
        )
        lagged = affected.select(
            "store_id",
            "earliest",
            F.col("previous_date").alias("sale_date"),
            F.col("previous_days_demand").alias("demand"),
        )
        preceding = lagged.union(stores.select(lagged.columns)).filter(
            sale_date < earliest
        )
        return affected.unionByName(preceding, allowMissingColumns=True)


def demand_lag_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each store's daily demand along with the demand of its previous reported day.

    A late or corrected report updates its own row and the next one.
    """
    folder = output_folder(spark, output_dir)
    lags = DemandLags(spark, folder)
    raw_reports = read_stream(spark, data_dir, "store_demand", STORE_DEMAND)
    reports = nans_to_null(raw_reports.select(*STORE_DAY, "report_id", "demand"))
    run_stream(reports, lags.process, folder, "demand_lags", every)
    return lags.features.read().drop("batch_id")
