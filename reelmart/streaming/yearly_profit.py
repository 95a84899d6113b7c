"""Incrementally update the yearly profit trend from the movie change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.changes.movies import get_latest_movie_facts
from reelmart.changes.table import MergeOnReadTable, to_change_records
from reelmart.functions.arithmetic import rounded_ratio
from reelmart.reports.measures import HAS_BUDGET, FIRST_TREND_YEAR, YEAR
from reelmart.sources.batch_log import BatchLog
from reelmart.sources.scratch import checkpoint

_MEASURES = {
    "profit": "bigint",
    "roi_clean": "decimal(26,6)",
    "vote_average": "decimal(22,2)",
}
_MOVIE_COLUMNS = ["movie_id", "release_year", "budget", *_MEASURES]


class YearlyProfit:
    """Maintains sums and counts per year. Each batch retracts its movies' previous values and adds the new ones."""

    def __init__(
        self, spark: SparkSession, location: str, since: int = FIRST_TREND_YEAR
    ):
        self.location = location
        self.since = since
        self._movies = MergeOnReadTable(spark, f"{location}/movies", "movie_id")
        self._years = BatchLog(spark, f"{location}/yearly_profit", _aggregate_deltas)

    def seed(self, movies_df: DataFrame) -> "YearlyProfit":
        """Initialize the state from the given movie facts, unless it is already initialized."""
        if not self._years.next_batch_id():
            self._movies.create(movies_df.selectExpr(*_MOVIE_COLUMNS))
            self._years.append(_to_signed_deltas(self._movies.initial, 1))
        return self

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of the movie change feed."""
        if not self._years.next_batch_id():
            raise RuntimeError(f"Seed {self.location} with the movie facts first")
        changes_df = checkpoint(
            to_change_records(
                get_latest_movie_facts(batch_df, roi_cap=None),
                "movie_id",
                _MOVIE_COLUMNS,
            )
        )
        self._movies.merge(changes_df, batch_id)
        # The before and after images are read by batch ID, so a replay after a crash produces the same deltas.
        old_df, new_df = self._movies.before_and_after(changes_df, batch_id)
        # Offset the batch ID by one, since the seed is batch 0 of the yearly table.
        self._years.append(
            _to_signed_deltas(old_df, -1).union(_to_signed_deltas(new_df, 1)),
            batch_id + 1,
            whole=True,
        )

    def read(self) -> DataFrame:
        """Return the release count, total profit, average ROI and average rating per year for movies with a budget."""
        yearly_df = self._years.read().filter(
            f"movies_released > 0 AND release_year >= {self.since}"
        )
        metric_columns = "movies_released", "total_profit", "avg_roi", "avg_rating"
        return yearly_df.selectExpr("release_year", *metric_columns).orderBy(
            "release_year"
        )


def _to_signed_deltas(movies_df: DataFrame, sign: int) -> DataFrame:
    delta_exprs = [f"{sign} * {column} AS {column}_sum" for column in _MEASURES]
    delta_exprs += [
        f"if({column} IS NULL, 0, {sign}) AS {column}_count" for column in _MEASURES
    ]
    return movies_df.filter(HAS_BUDGET).selectExpr(
        YEAR, f"{sign} AS movies_released", *delta_exprs
    )


def _aggregate_deltas(contributions: DataFrame) -> DataFrame:
    aggregates = ["sum(movies_released) AS movies_released"]
    aggregates += [
        f"CAST(sum({column}_sum) AS {dtype}) AS {column}_sum"
        for column, dtype in _MEASURES.items()
    ]
    aggregates += [f"sum({column}_count) AS {column}_count" for column in _MEASURES]
    yearly_df = contributions.groupBy("release_year").agg(*map(F.expr, aggregates))
    return yearly_df.withColumns(
        {
            "total_profit": F.expr("CASE WHEN profit_count > 0 THEN profit_sum END"),
            "avg_roi": rounded_ratio("roi_clean_sum", "roi_clean_count"),
            "avg_rating": rounded_ratio("vote_average_sum", "vote_average_count"),
        }
    )
