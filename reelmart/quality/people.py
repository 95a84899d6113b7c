"""Quality reports on orphan credits and on name collisions that affect reports grouped by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.cleaning.nested import DIRECTOR, PRODUCER, cast_mentions, crew_mentions
from reelmart.functions.text import folded_name
from reelmart.operators.keys import skew_safe_join, find_orphan_rows
from reelmart.sources.scratch import checkpoint, stage
from reelmart.sources.tables import union_all
from reelmart.warehouse.rules import denylist_condition


def orphan_credits(credits: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movies that have credits but no fact row, with the rejection reason and dropped link counts.

    Rejected ids are found first, using only the id columns. As long as there are few of them, the
    large nested columns are never shuffled. Those columns are parsed only for rejected rows.
    """
    rejected_ids, _ = stage(
        find_orphan_rows(credits.select("movie_id").distinct(), movies, "movie_id")
    )
    rejected = checkpoint(
        skew_safe_join(credits, rejected_ids, ["movie_id"], "left_semi")
    )
    entries = union_all(
        [
            rejected.selectExpr("movie_id", "'row' AS kind", "row_no AS id"),
            cast_mentions(rejected).selectExpr(
                "movie_id", "'actor' AS kind", "person_id AS id"
            ),
            crew_mentions(rejected).selectExpr(
                "movie_id", "job AS kind", "person_id AS id"
            ),
        ]
    )
    kind_by_column = {
        "credit_rows": "row",
        "actors": "actor",
        "directors": DIRECTOR,
        "producers": PRODUCER,
    }
    return (
        entries.distinct()
        .groupBy("movie_id")
        .agg(
            F.expr(f"if({denylist_condition()}, 'denied', 'unknown_movie') AS reason"),
            *(
                F.expr(f"count(id) FILTER (WHERE kind = '{kind}') AS {column}")
                for column, kind in kind_by_column.items()
            ),
        )
    )


def name_variant_groups(people: DataFrame) -> DataFrame:
    """Return people who share a name, ignoring case, accents and trailing spaces."""
    normalized = checkpoint(
        people.filter("person_name IS NOT NULL").withColumn(
            "folded", folded_name("person_name")
        )
    )
    groups = normalized.groupBy("folded").agg(
        F.expr("min(person_id) AS group_id"),
        F.expr("count(*) AS group_people"),
        F.expr("count(DISTINCT person_name) AS group_spellings"),
    )
    return skew_safe_join(
        normalized, groups.filter("group_people >= 2"), ["folded"]
    ).drop("folded")
