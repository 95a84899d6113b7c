"""Director, producer and lead actor reports. People are grouped by name, except in the partnerships report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.arithmetic import rounded_mean, rounded_ratio
from reelmart.operators.keys import skew_safe_join
from reelmart.operators.pairs import find_frequent_pairs
from reelmart.operators.ranking import top_per_group
from reelmart.operators.sequences import with_sequence_columns
from reelmart.reports.measures import (
    HAS_BUDGET,
    HAS_BUDGET_AND_PROFIT,
    MAX_LEAD_CAST_ORDER,
    MOVIE_REPORT_COLUMNS,
    RATING,
    YEAR,
    aggregate_performance,
)
from reelmart.warehouse.schema import (
    CAST,
    DIM_GENRES,
    DIM_PEOPLE,
    DIRECTORS,
    GENRES,
    PRODUCERS,
)
from reelmart.warehouse.star import Warehouse


def _get_directors_and_leads(warehouse: Warehouse) -> DataFrame:
    """Join director and lead credits to budgeted movies and person names once, for reuse across reports."""
    directors = warehouse.links(DIRECTORS).selectExpr(*DIRECTORS.key, "true AS directs")
    leads = (
        warehouse.links(CAST)
        .filter(f"cast_order <= {MAX_LEAD_CAST_ORDER}")
        .selectExpr(*CAST.key, "false AS directs")
    )
    movies = warehouse.movies.filter(HAS_BUDGET).select(*MOVIE_REPORT_COLUMNS)
    return warehouse.with_name(
        skew_safe_join(directors.union(leads), movies, ["movie_id"]), CAST
    ).drop("person_id")


def _get_top_people(
    credits: DataFrame,
    role: str,
    count_alias: str,
    sort_metric: str,
    min_movies: int,
    n: int,
) -> DataFrame:
    people = aggregate_performance(
        credits.withColumnRenamed("person_name", role), [role], count_alias
    )
    return (
        people.filter(f"{count_alias} >= {min_movies}")
        .orderBy(F.desc(sort_metric), role)
        .limit(n)
    )


def top_directors(warehouse: Warehouse, min_movies: int = 5, n: int = 20) -> DataFrame:
    """Return the highest-rated directors who have at least ``min_movies`` movies with known profit."""
    credits = warehouse.shared(_get_directors_and_leads).filter(
        f"directs AND {HAS_BUDGET_AND_PROFIT}"
    )
    return _get_top_people(
        credits, "director", "movies_directed", "avg_rating", min_movies, n
    )


def top_producers(warehouse: Warehouse, min_movies: int = 5, n: int = 20) -> DataFrame:
    """Return the most profitable producers who have at least ``min_movies`` movies with known profit."""
    credits = warehouse.along(warehouse.movies.filter(HAS_BUDGET_AND_PROFIT), PRODUCERS)
    return _get_top_people(
        credits, "producer", "movies_produced", "total_profit", min_movies, n
    )


def top_lead_actors(
    warehouse: Warehouse,
    max_order: int = MAX_LEAD_CAST_ORDER,
    min_movies: int = 5,
    n: int = 20,
) -> DataFrame:
    """Return the highest-rated actors who have a lead role in at least ``min_movies`` movies with known profit."""
    if max_order == MAX_LEAD_CAST_ORDER:
        leads = warehouse.shared(_get_directors_and_leads).filter(
            f"NOT directs AND {HAS_BUDGET_AND_PROFIT}"
        )
    else:
        leads = warehouse.along(
            warehouse.movies.filter(HAS_BUDGET_AND_PROFIT),
            CAST,
            f"cast_order <= {max_order}",
        )
    return _get_top_people(leads, "actor", "movies", "avg_rating", min_movies, n)


def top_directors_by_genre(
    warehouse: Warehouse, min_movies: int = 3, k: int = 3
) -> DataFrame:
    """Return the ``k`` highest-rated directors in each genre, including ties."""
    warehouse.prepare(DIM_GENRES, DIM_PEOPLE)
    credits = warehouse.along(
        warehouse.shared(_get_directors_and_leads).filter(
            f"directs AND {HAS_BUDGET_AND_PROFIT}"
        ),
        GENRES,
    )
    metrics = aggregate_performance(
        credits.withColumnRenamed("person_name", "director"),
        ["genre_name", "director"],
        "movies",
    )
    eligible = metrics.filter(f"movies >= {min_movies}").drop("avg_roi")
    top_ranked = top_per_group(
        eligible,
        ["genre_name"],
        "avg_rating DESC",
        k,
        "rating_rank_in_genre",
        ranking="rank",
    )
    return top_ranked.orderBy("genre_name", "rating_rank_in_genre", "director")


def actor_rolling_rating(
    warehouse: Warehouse,
    actors: Sequence[str] | None = None,
    min_movies: int = 10,
    window: int = 3,
) -> DataFrame:
    """Return the rolling average rating of actors with at least ``min_movies`` leads, optionally filtered to ``actors``."""
    roles = warehouse.shared(_get_directors_and_leads).filter("NOT directs")
    roles = roles.filter(
        "person_name IS NOT NULL"
        if actors is None
        else F.col("person_name").isin(*actors)
    )
    rating_lags = {
        f"rating_{offset}_back": ("vote_average", offset) for offset in range(1, window)
    }
    roles_with_lags = with_sequence_columns(
        roles.selectExpr(
            "person_name AS actor", "movie_id", "title", YEAR, "vote_average"
        ),
        ["actor"],
        ["release_year", "movie_id"],
        lags=rating_lags,
    )
    sum_sql = " + ".join(
        f"coalesce({rating}, 0)" for rating in ("vote_average", *rating_lags)
    )
    count_sql = " + ".join(
        f"int({rating} IS NOT NULL)" for rating in ("vote_average", *rating_lags)
    )
    return (
        roles_with_lags.filter(f"group_size >= {min_movies}")
        .withColumn("rolling_avg_rating", rounded_ratio(sum_sql, count_sql))
        .selectExpr(
            "actor",
            "int(position) AS movie_number",
            "movie_id",
            "title",
            YEAR,
            RATING,
            "rolling_avg_rating",
        )
        .orderBy("actor", "movie_number")
    )


def director_actor_partnerships(warehouse: Warehouse, min_movies: int = 3) -> DataFrame:
    """Return director and lead actor pairs, keyed by id, who made at least ``min_movies`` movies together."""
    people = warehouse.table(DIM_PEOPLE)
    directors = warehouse.links(DIRECTORS).selectExpr(
        "movie_id", "person_id AS director_id"
    )
    leads = warehouse.links(CAST).filter(f"cast_order <= {MAX_LEAD_CAST_ORDER}")
    pair_movies = find_frequent_pairs(
        directors,
        leads.selectExpr("movie_id", "person_id AS actor_id"),
        "movie_id",
        min_movies,
    )
    pairs = (
        skew_safe_join(
            pair_movies.filter("director_id != actor_id"),
            warehouse.movies,
            ["movie_id"],
        )
        .groupBy("director_id", "actor_id")
        .agg(
            F.expr("count(*) AS movies"),
            rounded_mean("vote_average").alias("avg_rating"),
            F.expr(f"sum(profit) FILTER (WHERE {HAS_BUDGET}) AS total_profit"),
            F.expr("int(min(release_year)) AS first_year"),
            F.expr("int(max(release_year)) AS last_year"),
        )
        .filter(f"movies >= {min_movies}")
    )
    named_pairs = pairs
    for role in ("director", "actor"):
        named_pairs = skew_safe_join(
            named_pairs, people.toDF(f"{role}_id", role), [f"{role}_id"]
        )
    return named_pairs.selectExpr(
        "director_id", "actor_id", "director", "actor", *pairs.columns[2:]
    )
