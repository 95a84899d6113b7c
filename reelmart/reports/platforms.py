"""Streaming platform reports on catalog size, critic scores, age ratings and profit.

A title counts toward each of its platforms. *Matched* titles are those linked to a movie. They
use that movie's metrics, so a movie with two catalog ids contributes twice.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.cleaning.catalog import PLATFORMS
from reelmart.functions.arithmetic import rounded_mean, rounded_percent
from reelmart.operators.keys import enforce_foreign_key, skew_safe_join
from reelmart.operators.ranking import top_per_group
from reelmart.reports.measures import (
    FIRST_TREND_YEAR,
    MOVIE_REPORT_COLUMNS,
    YEAR,
    aggregate_performance,
)
from reelmart.sources.scratch import checkpoint
from reelmart.warehouse.schema import (
    COLLECTIONS,
    DIM_COLLECTIONS,
    DIM_PLATFORMS,
    FACT_STREAMING,
    GENRES,
    MOVIE_PLATFORMS,
)
from reelmart.warehouse.star import Warehouse


def _get_platform_titles(warehouse: Warehouse) -> DataFrame:
    titles = warehouse.titles.select(
        "streaming_id", "title", "release_year", "age_rating", "rt_score"
    )
    return warehouse.offers.join(titles, "streaming_id")


def matched_offers(warehouse: Warehouse) -> DataFrame:
    """Return one row per matched title and platform, with the title's ``movie_id``."""
    links = (
        warehouse.table(FACT_STREAMING)
        .select("streaming_id", "movie_id")
        .filter("movie_id IS NOT NULL")
    )
    return warehouse.offers.join(links, "streaming_id")


def _get_platform_movies(warehouse: Warehouse) -> DataFrame:
    return skew_safe_join(
        warehouse.shared(matched_offers),
        warehouse.movies.select(*MOVIE_REPORT_COLUMNS),
        ["movie_id"],
    )


def _with_percent_of_total(
    df: DataFrame, value_column: str, output_column: str
) -> DataFrame:
    """Add each row's percentage of the total. The window is unpartitioned, as tinyint group keys keep inputs small."""
    with_total = df.selectExpr("*", f"sum({value_column}) OVER () AS _total")
    return with_total.withColumn(
        output_column, rounded_percent(value_column, "_total")
    ).drop("_total")


def platform_catalog_size(warehouse: Warehouse) -> DataFrame:
    """Count the titles on each platform, largest catalog first."""
    sizes = warehouse.offers.groupBy("platform_name").agg(
        F.expr("count(*) AS title_count")
    )
    return sizes.orderBy(F.desc("title_count"), "platform_name")


def exclusive_vs_multi(warehouse: Warehouse) -> DataFrame:
    """Count titles on exactly one platform versus all others, including those on no platform."""
    availability_type = F.expr(
        "if(platform_count = 1, 'Exclusive', 'Multi-platform') AS availability_type"
    )
    return warehouse.titles.groupBy(availability_type).agg(
        F.expr("count(*) AS title_count")
    )


def platform_overlap(warehouse: Warehouse) -> DataFrame:
    """Return the distribution of titles by number of platforms, including zero."""
    counts = warehouse.titles.groupBy(
        F.expr("int(platform_count) AS platform_count")
    ).agg(F.expr("count(*) AS title_count"))
    return _with_percent_of_total(counts, "title_count", "pct_of_catalog").orderBy(
        "platform_count"
    )


def platform_avg_score(warehouse: Warehouse) -> DataFrame:
    """Return each platform's mean critic score, highest first."""
    return (
        warehouse.shared(_get_platform_titles)
        .filter("rt_score IS NOT NULL")
        .groupBy("platform_name")
        .agg(
            F.expr("count(*) AS titles"), rounded_mean("rt_score").alias("avg_rt_score")
        )
        .orderBy(F.desc("avg_rt_score"), "platform_name")
    )


def platform_age_mix(warehouse: Warehouse) -> DataFrame:
    """Count titles by platform and age rating."""
    return (
        warehouse.shared(_get_platform_titles)
        .filter("age_rating IS NOT NULL")
        .groupBy("platform_name", "age_rating")
        .agg(F.expr("count(*) AS title_count"))
        .orderBy("platform_name", F.desc("title_count"), "age_rating")
    )


def platform_top_scored(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return each platform's ``k`` highest-scoring titles, breaking ties by most recent release year."""
    scored_titles = warehouse.shared(_get_platform_titles).filter(
        "rt_score IS NOT NULL"
    )
    order_by = "rt_score DESC, release_year DESC, title, streaming_id"
    return (
        top_per_group(scored_titles, ["platform_name"], order_by, k, "platform_rank")
        .selectExpr(
            "platform_name",
            "platform_rank",
            "streaming_id",
            "title",
            YEAR,
            "double(rt_score) AS rt_score",
        )
        .orderBy("platform_name", "platform_rank")
    )


def platform_performance(warehouse: Warehouse) -> DataFrame:
    """Return the rating, ROI and profit of each platform's matched titles, most profitable first."""
    platforms = aggregate_performance(
        warehouse.shared(_get_platform_movies),
        ["platform_name"],
        "matched_titles",
        distinct=False,
    )
    return platforms.orderBy(F.desc("total_profit"), "platform_name")


def platform_year_trend(
    warehouse: Warehouse, since: int = FIRST_TREND_YEAR
) -> DataFrame:
    """Return the count, rating and ROI of matched movies by platform and release year."""
    platform_movies = warehouse.shared(_get_platform_movies).filter(
        f"release_year >= {since}"
    )
    return (
        aggregate_performance(
            platform_movies, ["platform_name", "release_year"], "movie_count"
        )
        .selectExpr("platform_name", YEAR, "movie_count", "avg_rating", "avg_roi")
        .orderBy("platform_name", "release_year")
    )


def platform_profit_share(warehouse: Warehouse) -> DataFrame:
    """Return each platform's share of the total profit across all platforms."""
    platform_movies = warehouse.shared(_get_platform_movies).filter(
        "profit IS NOT NULL"
    )
    profits = platform_movies.groupBy("platform_name").agg(
        F.expr("sum(profit) AS total_profit")
    )
    return _with_percent_of_total(profits, "total_profit", "profit_share_pct").orderBy(
        F.desc("total_profit"), "platform_name"
    )


def platform_top_profit(warehouse: Warehouse, k: int = 5) -> DataFrame:
    """Return each platform's ``k`` most profitable matched titles."""
    platform_movies = warehouse.shared(_get_platform_movies).filter(
        "profit IS NOT NULL"
    )
    return (
        top_per_group(
            platform_movies,
            ["platform_name"],
            "profit DESC, movie_id, streaming_id",
            k,
            "movie_rank",
        )
        .selectExpr("platform_name", "movie_rank", "movie_id", "title", YEAR, "profit")
        .orderBy("platform_name", "movie_rank")
    )


def _genre_counts(warehouse: Warehouse) -> DataFrame:
    movies = warehouse.shared(matched_offers).select("platform_name", "movie_id")
    genre_movies = warehouse.along(movies, GENRES)
    return genre_movies.groupBy("platform_name", "genre_name").agg(
        F.expr("count(DISTINCT movie_id) AS movie_count")
    )


def platform_genre_mix(warehouse: Warehouse) -> DataFrame:
    """Count distinct matched movies by platform and genre."""
    return warehouse.shared(_genre_counts).orderBy(
        "platform_name", F.desc("movie_count"), "genre_name"
    )


def platform_top_genres(warehouse: Warehouse, k: int = 3) -> DataFrame:
    """Return each platform's top ``k`` genres by dense rank of movie count, including ties."""
    counts = warehouse.shared(_genre_counts)
    top_genres = top_per_group(
        counts, ["platform_name"], "movie_count DESC", k, "genre_rank", "dense_rank"
    )
    return top_genres.orderBy("platform_name", "genre_rank", "genre_name")


def _platforms_per_title(warehouse: Warehouse) -> DataFrame:
    """Collect each title's platform ids. The bridge table's key guarantees there are no duplicates."""
    return (
        warehouse.links(MOVIE_PLATFORMS)
        .groupBy("streaming_id")
        .agg(F.expr("collect_list(platform_id) AS platform_ids"))
    )


def platform_pair_overlap(warehouse: Warehouse) -> DataFrame:
    """Return the shared title count and Jaccard similarity for each pair of platforms."""
    pair_structs = []
    for platform_a, platform_b in combinations(PLATFORMS, 2):
        on_a, on_b = (
            f"array_contains(platform_ids, {platform.id}Y)"
            for platform in (platform_a, platform_b)
        )
        pair_structs.append(f"""struct(
            '{platform_a.name}' AS platform_a,
            '{platform_b.name}' AS platform_b,
            count_if({on_a} AND {on_b}) AS shared_titles,
            count_if({on_a} AND NOT {on_b}) AS only_a,
            count_if({on_b} AND NOT {on_a}) AS only_b)""")
    overlaps = _platforms_per_title(warehouse).selectExpr(
        f"inline(array({', '.join(pair_structs)}))"
    )
    return overlaps.selectExpr(
        "*", "try_divide(shared_titles, shared_titles + only_a + only_b) AS jaccard"
    )


def platform_scorecard(warehouse: Warehouse) -> DataFrame:
    """Summarize each platform's catalog size, exclusivity, median critic scores and franchise count."""
    titles = warehouse.table(FACT_STREAMING).select(
        "streaming_id", "movie_id", "rt_score"
    )
    titles = checkpoint(
        titles.join(_platforms_per_title(warehouse), "streaming_id", "left")
    )
    offers = titles.selectExpr(
        "*",
        "explode(platform_ids) AS platform_id",
        "size(platform_ids) = 1 AS is_exclusive",
    )
    # The median's memory is bounded: it keeps one counter per distinct value, and decimal(5,2) has fewer than 200,000.
    metrics = offers.groupBy("platform_id").agg(
        F.expr("count(*) AS titles"),
        F.expr("count_if(is_exclusive) AS exclusive_titles"),
        F.expr("count(movie_id) AS matched_titles"),
        F.expr("median(rt_score) AS median_rt_score"),
        F.expr(
            "median(rt_score) FILTER (WHERE is_exclusive) AS exclusive_median_rt_score"
        ),
    )
    platform_movies = (
        offers.filter("movie_id IS NOT NULL")
        .select("platform_id", "movie_id")
        .distinct()
    )
    platform_collections = (
        skew_safe_join(warehouse.links(COLLECTIONS), platform_movies, ["movie_id"])
        .drop("movie_id")
        .distinct()
    )
    franchise_counts = (
        enforce_foreign_key(
            platform_collections, warehouse.table(DIM_COLLECTIONS), "collection_id"
        )
        .groupBy("platform_id")
        .agg(F.expr("count(*) AS franchises"))
    )
    count_columns = ["titles", "exclusive_titles", "matched_titles"]
    return (
        warehouse.table(DIM_PLATFORMS)
        .join(metrics, "platform_id", "left")
        .join(franchise_counts, "platform_id", "left")
        .fillna(0, [*count_columns, "franchises"])
        .withColumn(
            "coverage_pct",
            F.try_divide(F.expr("100 * titles"), titles.groupBy().count().scalar()),
        )
        .orderBy("platform_id")
        .select(
            "platform_name",
            *count_columns,
            "coverage_pct",
            "median_rt_score",
            "exclusive_median_rt_score",
            "franchises",
        )
    )
