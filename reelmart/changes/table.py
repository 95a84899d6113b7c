"""A merge-on-read table that applies batches of upserts and deletes idempotently and in any order."""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.keys import last_per_key, skew_safe_join, filter_to_batch_keys
from reelmart.sources.batch_log import BatchLog
from reelmart.sources.keyed import KEY_BUCKET, SMALL_PAGE_OPTIONS, with_key_bucket
from reelmart.sources.tables import read_table, store

# Changes to a record are ordered by ``changed_at``, with ties broken by ``update_id``; the highest version wins.
# ``revision`` lets a correction supersede the change that it corrects, but not a newer one.
VERSION_EXPR = "struct(changed_at, update_id, 0 AS revision) AS version"
IS_DELETED = "is_deleted IS TRUE"
# Default number of batches to split a stored feed into.
DEFAULT_BATCH_COUNT = 3
_NULL_VERSION_EXPR = "CAST(NULL AS STRUCT<changed_at: TIMESTAMP, update_id: BIGINT, revision: INT>) AS version"


class MergeOnReadTable:
    """An initial snapshot plus a change log in which each entry replaces all rows for one key.

    Parquet cannot be updated in place, and a batch of scattered keys would touch every file. A merge
    therefore only appends its batch, and reads apply the latest change per key to the snapshot.
    A delete stays in the log as a tombstone (a change with no rows), so an older change cannot undo it.
    """

    def __init__(self, spark: SparkSession, location: str, key: str):
        self.spark = spark
        self.location = location
        self.key = key
        self._log = BatchLog(spark, f"{location}/changes", self._winners, key=[key])

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot."""
        if self._log.next_batch_id():
            raise FileExistsError(
                f"{self.location} has taken changes already; start over in a new location"
            )
        self._initial = store(
            with_key_bucket(df, [self.key]),
            self.location,
            "initial",
            **SMALL_PAGE_OPTIONS,
        )

    @property
    def initial(self) -> DataFrame:
        """The initial snapshot, with no changes applied."""
        return self._initial.drop(KEY_BUCKET)

    @cached_property
    def _initial(self) -> DataFrame:
        return read_table(self.spark, self.location, "initial")

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Append change records: the key, a ``version``, and ``rows``, an array of structs of the non-key columns."""
        self._log.append(changes.select(self.key, "version", "rows"), batch_id)

    def amend(self, corrected_rows: DataFrame) -> None:
        """Merge corrected copies of rows returned by ``read`` as a new revision. Requires one row per key."""
        next_version_expr = "struct(version.changed_at, version.update_id, coalesce(version.revision, 0) + 1 AS revision)"
        self.merge(
            to_change_records(
                corrected_rows,
                self.key,
                self.initial.columns,
                f"{next_version_expr} AS version",
                "false",
            )
        )

    def read(self) -> DataFrame:
        """Return the current rows with their ``version``, which is null for unchanged rows."""
        return self._overlay(self.initial, self._log.read())

    def before_and_after(
        self, changes: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of a batch's keys, reading only the Parquet pages that contain them."""
        prior_log = self._log.scan(before=batch_id)
        prior_changes = prior_log and self._winners(
            filter_to_batch_keys(prior_log, changes, [self.key])
        )
        before_image = self._overlay(
            filter_to_batch_keys(self._initial, changes, [self.key]), prior_changes
        )
        return before_image, self._rows_of(
            self._winners(prior_changes.union(changes) if prior_changes else changes)
        )

    def _winners(self, changes: DataFrame) -> DataFrame:
        return last_per_key(changes, [self.key], "version")

    def _rows_of(self, latest_changes: DataFrame) -> DataFrame:
        return latest_changes.selectExpr(self.key, "inline(rows)", "version")

    def _overlay(
        self, snapshot: DataFrame, latest_changes: DataFrame | None
    ) -> DataFrame:
        snapshot = snapshot.selectExpr("*", _NULL_VERSION_EXPR)
        if latest_changes is None:
            return snapshot
        unchanged = skew_safe_join(
            snapshot, latest_changes.select(self.key), [self.key], "left_anti"
        )
        return unchanged.unionByName(
            self._rows_of(latest_changes), allowMissingColumns=True
        )


def to_change_records(
    records: DataFrame,
    key: str,
    columns: Sequence[str],
    version_expr: str = "version",
    delete_condition: str = IS_DELETED,
) -> DataFrame:
    """Convert single-row upserts and deletes into change records for ``MergeOnReadTable.merge``."""
    value_cols = ", ".join(column for column in columns if column != key)
    return records.selectExpr(
        key,
        version_expr,
        f"if({delete_condition}, array(), array(struct({value_cols}))) AS rows",
    )


def split_into_batches(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a stored feed into at most ``num_batches`` batches of similar size, ordered by ``received_at``."""
    fractions = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches + 1))
    quantiles = (
        feed.selectExpr(
            f"percentile_approx(unix_seconds(received_at), array({fractions}))"
        ).first()[0]
        or []
    )
    boundaries = [None, *sorted(set(quantiles[:-1])), None]
    return [
        feed.filter(
            "true" if start is None else f"received_at > timestamp_seconds({start})"
        ).filter("true" if end is None else f"received_at <= timestamp_seconds({end})")
        for start, end in pairwise(boundaries)
    ]
