"""Link incoming catalog records to movies and track the daily match rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.changes.table import IS_DELETED
from reelmart.cleaning.catalog import PLATFORMS, clean_catalog, unpivot_platforms
from reelmart.operators.keys import filter_to_batch_keys
from reelmart.sources.batch_log import BatchLog
from reelmart.sources.raw import CATALOG_UPDATES
from reelmart.sources.tables import literal_table
from reelmart.warehouse.derived import link_batch
from reelmart.warehouse.rules import MATCH_STATUS

LATE_AFTER_HOURS = 24
_MICROS_PER_HOUR = 3_600_000_000

_RECORD_COLUMNS = (
    "update_id",
    "changed_at",
    "streaming_id",
    "title",
    "release_year",
    "age_rating",
    "rt_score",
    "platform_count",
    "movie_id",
)
_DAILY_COUNTS = {
    "record_count": "true",
    "matched_records": "movie_id IS NOT NULL",
    "with_score": "rt_score IS NOT NULL",
    "with_age_rating": "age_rating IS NOT NULL",
    "late_records": f"unix_micros(received_at) - unix_micros(changed_at) > {LATE_AFTER_HOURS * _MICROS_PER_HOUR}",
}


class CatalogLinker:
    """Cleans, links and appends each catalog record exactly once, even if it is redelivered."""

    def __init__(self, location: str, match_index: DataFrame):
        self.location = location
        self.match_index = match_index
        self._records = BatchLog(match_index.sparkSession, f"{location}/linked_records")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of the catalog feed, deduplicating against earlier batches."""
        linked_df = self._linked(
            batch_df.filter(f"id IS NOT NULL AND NOT {IS_DELETED}").distinct(), batch_id
        )
        existing_df = self._records.scan(before=batch_id)
        if existing_df:
            # Literal bounds allow predicate pushdown, so the scan skips files that cannot contain a duplicate.
            min_id, max_id = batch_df.agg(
                F.min("update_id"), F.max("update_id")
            ).first()
            pruned_df = existing_df.filter(F.col("update_id").between(min_id, max_id))
            linked_df = linked_df.join(
                filter_to_batch_keys(pruned_df, batch_df, ["update_id"]),
                "update_id",
                "left_anti",
            )
        self._records.append(linked_df, batch_id)

    def stored(self) -> DataFrame:
        """Return all records with their platform flags, arrival time and the ``batch_id`` they first appeared in."""
        spark = self.match_index.sparkSession
        return self._records.read() or self._linked(
            literal_table(spark, [], CATALOG_UPDATES.schema), 0
        )

    def read(self) -> DataFrame:
        """Return the linked records, including superseded ones."""
        return self.stored().selectExpr(
            *_RECORD_COLUMNS, f"{MATCH_STATUS} AS match_status"
        )

    def _linked(self, records_df: DataFrame, batch_id: int) -> DataFrame:
        flag_columns = [platform.flag for platform in PLATFORMS]
        linked_df = link_batch(clean_catalog(records_df), self.match_index)
        return linked_df.selectExpr(
            *_RECORD_COLUMNS, *flag_columns, "received_at", f"{batch_id}L AS batch_id"
        )


class DailyMatchRate:
    """Counts linked records per platform and UTC change date. Late records update the date they were changed on."""

    def __init__(self, location: str, match_index: DataFrame):
        self.location = location
        self.linker = CatalogLinker(location, match_index)
        self._days = BatchLog(
            match_index.sparkSession,
            f"{location}/daily_match_rate",
            _aggregate_daily_counts,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Link a micro-batch of the catalog feed and add its new records to the daily counts."""
        self.linker.process(batch_df, batch_id)
        self._days.append(
            _to_daily_counts(self.linker.stored().filter(f"batch_id = {batch_id}")),
            batch_id,
            whole=True,
        )

    def read(self) -> DataFrame:
        """Return match rate, completeness and lateness metrics per day and platform."""
        return self._days.read() or _aggregate_daily_counts(
            _to_daily_counts(self.linker.stored())
        )


def _to_daily_counts(records_df: DataFrame) -> DataFrame:
    # Derive the date from days since the epoch so that it does not depend on the session time zone.
    day_expr = f"date_from_unix_date(int(floor(unix_micros(changed_at) / {24 * _MICROS_PER_HOUR}))) AS change_day"
    return unpivot_platforms(
        records_df,
        day_expr,
        *(f"bigint({cond}) AS {name}" for name, cond in _DAILY_COUNTS.items()),
    )


def _aggregate_daily_counts(tallies: DataFrame) -> DataFrame:
    aggregates = [F.expr(f"sum({name}) AS {name}") for name in _DAILY_COUNTS]
    daily_df = tallies.groupBy("change_day", "platform_name").agg(*aggregates)
    return daily_df.selectExpr("*", "100 * matched_records / record_count AS match_pct")
