"""Tables that are updated by upserting increments, which may arrive out of order."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, rank

from panelcast.functions.dates import DateRange, week_start
from panelcast.incremental.stored_table import StoredTable
from panelcast.operators.accuracy import clean_prediction_log, weekly_rollup
from panelcast.operators.dedup import deduplicate_by_key
from panelcast.operators.extraction import (
    EXTRACTION_PERIOD,
    MONEY,
    daily_totals,
    total_columns,
)
from panelcast.operators.panel import LOCATION_DAY_KEY, clean_panel
from panelcast.operators.residuals import LOCATION_WEEK
from panelcast.operators.station_reports import (
    STATION_YEAR_KEYS,
    WEATHER_PERIOD,
    get_latest_report_ids,
    build_station_days,
)
from panelcast.sources.inputs import Source, read_shifts
from panelcast.sources.scratch import ScratchFolder
from panelcast.sources.tables import MEASURES

STATION_BUCKETS = 1024


class UpsertTable(StoredTable):
    """A table that reduces each increment to updates and merges them into the affected partitions only.

    Each partition is double-buffered across two slots. Merged rows are written to the inactive slot, and the increment's
    commit record lists the active slot of every partition. Readers therefore never see a partially applied increment,
    and a DataFrame returned by ``read`` stays valid through the next increment.
    """

    schema: str
    # SQL partition expression. Must be valid for both update rows and stored rows.
    partition: str

    @abstractmethod
    def _condense(self, df: DataFrame, increment_index: int) -> DataFrame:
        """Reduce the raw rows of increment ``increment_index`` to the updates to merge."""

    @abstractmethod
    def _merge(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the merged rows that replace ``existing_df``."""

    def read(self) -> DataFrame:
        n_applied = self.n_applied()
        return self._read_slots(
            self._record(n_applied - 1)["slots"] if n_applied else {}
        )

    def _write(self, df: DataFrame, increment_index: int) -> dict:
        last_commit = (
            self._record(increment_index - 1)
            if increment_index
            else {"partition": self.partition, "slots": {}}
        )
        if last_commit["partition"] != self.partition:
            raise ValueError(
                f"{self.folder} is partitioned by {last_commit['partition']}, not by {self.partition}."
            )
        slots = last_commit["slots"]
        partition_col = expr(self.partition).cast("string")
        with ScratchFolder(self.spark, "increment") as scratch:
            updates_df = scratch.keep(self._condense(df, increment_index))
            affected_partitions = [
                name
                for (name,) in updates_df.select(partition_col).distinct().collect()
            ]
            existing_df = self._read_slots(
                {name: slots[name] for name in affected_partitions if name in slots}
            )
            new_slots = {name: 1 - slots.get(name, 1) for name in affected_partitions}
            slot_col = partition_col.isin(
                [name for name in affected_partitions if new_slots[name]]
            ).cast("int")
            # Rebalance to coalesce small partitions into few files and split large ones across tasks.
            merged_df = (
                self._merge(existing_df, updates_df)
                .withColumns({"part": partition_col, "slot": slot_col})
                .hint("rebalance", "part")
            )
            writer = merged_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("part", "slot").parquet(f"{self.folder}/rows")
        return {"partition": self.partition, "slots": slots | new_slots}

    def _read_slots(self, slots: dict[str, int]) -> DataFrame:
        if not slots:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = (
            f"{self.folder}/rows/part={name}/slot={slot}"
            for name, slot in slots.items()
        )
        return self.spark.read.schema(self.schema).parquet(*paths)


class DailyTotalsTable(UpsertTable):
    """Daily totals built from increments of ``union_facts``. Each row tracks the first and last increment to affect it."""

    schema = (
        f"location_id bigint, obs_date date, daily_sales {MONEY}, daily_tips {MONEY},"
        " n_sales_facts bigint, n_tip_facts bigint, first_increment int, last_increment int"
    )
    partition = "trunc(obs_date, 'week')"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shifts: Source,
        period: DateRange = EXTRACTION_PERIOD,
    ) -> None:
        """If ``shifts`` is a path, it is reloaded for every increment."""
        super().__init__(spark, folder)
        self._shifts, self._period = shifts, period

    def totals(self) -> DataFrame:
        return self.read().drop("first_increment", "last_increment")

    def changes_since(self, increment_index: int) -> DataFrame:
        """Return the totals with a ``row_change`` column giving each row's change type since the given increment."""
        change_type_sql = f"""CASE
            WHEN last_increment <= {increment_index} THEN 'unchanged'
            WHEN first_increment > {increment_index} THEN 'inserted'
            ELSE 'updated'
        END"""
        return (
            self.read()
            .withColumn("row_change", expr(change_type_sql))
            .drop("first_increment", "last_increment")
        )

    def _condense(self, df: DataFrame, increment_index: int) -> DataFrame:
        totals_df = daily_totals(
            df, read_shifts(self.spark, self._shifts), self._period
        )
        return totals_df.withColumns(
            {
                "first_increment": lit(increment_index),
                "last_increment": lit(increment_index),
            }
        )

    def _merge(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        increment_aggs = F.min("first_increment").alias("first_increment"), F.max(
            "last_increment"
        ).alias("last_increment")
        return (
            existing_df.unionByName(updates_df)
            .groupBy(*LOCATION_DAY_KEY)
            .agg(*total_columns(), *increment_aggs)
        )


class CleanPanelTable(UpsertTable):
    """The cleaned, deduplicated panel, built from increments of raw panel rows."""

    schema = (
        "location_id bigint, obs_date date, row_id bigint, city_id bigint,"
        " daily_sales double, daily_tips double, n_copies bigint"
    )
    partition = "trunc(obs_date, 'week')"

    def _condense(self, df: DataFrame, increment_index: int) -> DataFrame:
        return clean_panel(df)

    def _merge(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            existing_df.unionByName(updates_df),
            LOCATION_DAY_KEY,
            "row_id",
            n_copies=F.sum("n_copies"),
        )


class WeeklyAccuracyTable(UpsertTable):
    """Weekly rollup of prediction log increments. Each week stores its daily rows to deduplicate redelivered records."""

    schema = (
        "location_id bigint, week_start date, true_weekly double, pred_weekly double, n_days bigint,"
        " true_avg_per_day double, pred_avg_per_day double, is_partial_week boolean,"
        " days array<struct<obs_date: date, daily_tips: double, pred_tips: double>>"
    )
    partition = "week_start"

    def read(self) -> DataFrame:
        return super().read().drop("days")

    def _condense(self, df: DataFrame, increment_index: int) -> DataFrame:
        return clean_prediction_log(df).withColumn("week_start", week_start("obs_date"))

    def _merge(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        daily_df = (
            existing_df.selectExpr(*LOCATION_WEEK, "inline(days)")
            .unionByName(updates_df)
            .distinct()
        )
        days_by_week_df = daily_df.groupBy(*LOCATION_WEEK).agg(
            expr("collect_list(struct(obs_date, daily_tips, pred_tips)) AS days")
        )
        return weekly_rollup(daily_df).join(days_by_week_df, LOCATION_WEEK)


class StationWeatherTable(UpsertTable):
    """Daily station weather built from increments of reports. The latest report replaces the whole station-year.

    Each report also writes a marker row with a null date. For an empty report, this row acts as a tombstone for older
    reports and keeps the partition non-empty, since dynamic partition overwrite would otherwise skip it.
    """

    schema = (
        "station_id bigint, report_year int, obs_date date,"
        f" {', '.join(f'{name} double' for name in MEASURES)}, report_id bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: DateRange = WEATHER_PERIOD,
        n_buckets: int = STATION_BUCKETS,
    ) -> None:
        """Stations are hash-partitioned into ``n_buckets``. More buckets mean a small increment rewrites less data."""
        super().__init__(spark, folder)
        self._period = period
        self.partition = f"int(pmod(xxhash64(station_id), {n_buckets}))"

    def read(self) -> DataFrame:
        return super().read().filter("obs_date IS NOT NULL")

    def _condense(self, df: DataFrame, increment_index: int) -> DataFrame:
        markers_df = get_latest_report_ids(df, self._period)
        return build_station_days(df, self._period).unionByName(
            markers_df, allowMissingColumns=True
        )

    def _merge(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            updates_df.withColumn("is_new", lit(True))
        )
        latest_first = Window.partitionBy(*STATION_YEAR_KEYS).orderBy(
            desc("report_id"), "is_new"
        )
        return (
            combined_df.withColumn("age", rank().over(latest_first))
            .filter("age = 1")
            .drop("age", "is_new")
        )
