"""Denormalized dashboard tables: a cube of key metrics and a wide table with one row per movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.keys import skew_safe_join
from reelmart.reports.measures import HAS_BUDGET, DECADE, MAX_LEAD_CAST_ORDER, YEAR
from reelmart.reports.platforms import matched_offers
from reelmart.sources.tables import union_all
from reelmart.warehouse import schema
from reelmart.warehouse.star import Warehouse

_CUBE_MEANS = {
    "avg_rating": "vote_average",
    "avg_roi": "roi_clean",
    "avg_roi_capped": "roi_capped",
}
_PROFILE_LISTS = (
    "genres",
    "franchises",
    "studios",
    "directors",
    "producers",
    "lead_actors",
    "platforms",
)


def dashboard_cube(warehouse: Warehouse) -> DataFrame:
    """Aggregate key metrics over all eight grouping sets of decade, genre and platform.

    A movie can have several genres and platforms, so a plain ``cube`` would double-count it in the
    subtotals. Instead, each movie gets one row per dimension value plus one for the "all" level.
    """
    warehouse.prepare(schema.FACT_MOVIES, schema.FACT_STREAMING, schema.DIM_GENRES)
    movies = warehouse.table(schema.FACT_MOVIES).selectExpr(
        "movie_id",
        DECADE,
        f"CASE WHEN {HAS_BUDGET} THEN profit END AS profit",
        *_CUBE_MEANS.values(),
    )
    links_by_dimension = {
        "genre": warehouse.named_links(schema.GENRES),
        "platform": matched_offers(warehouse),
    }
    for dimension, links in links_by_dimension.items():
        dimension_values = links.selectExpr(
            "movie_id", f"true AS by_{dimension}", f"{dimension}_name"
        ).distinct()
        exploded = movies.selectExpr(
            "*", f"explode(array(true, false)) AS by_{dimension}"
        )
        movies = skew_safe_join(
            exploded, dimension_values, ["movie_id", f"by_{dimension}"], "left"
        )

    partial_aggs = {"movie_count": "count(*)", "total_profit": "sum(profit)"}
    for column in _CUBE_MEANS.values():
        partial_aggs |= {
            f"{column}_sum": f"sum({column})",
            f"{column}_count": f"count({column})",
        }
    group_keys = ["by_genre", "genre_name", "by_platform", "platform_name"]
    by_decade = movies.groupBy("decade", *group_keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in partial_aggs.items())
    )
    # Each movie has only one decade, so that dimension can be rolled up from the partial aggregates.
    labels_sql = "if(grouping(decade) = 0, 'decade', NULL), if(by_genre, 'genre', NULL), if(by_platform, 'platform', NULL)"
    cube = by_decade.groupingSets(
        [["decade", *group_keys], group_keys], "decade", *group_keys
    ).agg(
        F.expr(
            f"coalesce(nullif(concat_ws('+', {labels_sql}), ''), 'all') AS grouped_by"
        ),
        F.expr("sum(movie_count) AS movie_count"),
        F.expr("sum(total_profit) AS total_profit"),
        *(
            F.expr(
                f"try_divide(double(sum({column}_sum)), sum({column}_count)) AS {alias}"
            )
            for alias, column in _CUBE_MEANS.items()
        ),
    )
    return cube.selectExpr(
        "grouped_by",
        "decade",
        "genre_name",
        "platform_name",
        "movie_count",
        "total_profit",
        *_CUBE_MEANS,
    )


def movie_profile_table(warehouse: Warehouse) -> DataFrame:
    """Return one row per movie with its genres, franchises, studios, people and platforms as sorted '|' lists.

    Joining the bridge tables to each other would fan out, so they are unioned and then pivoted
    in a single aggregation. Only names that appear in the output are collected.
    """
    dimensions = (
        schema.DIM_PEOPLE,
        schema.DIM_GENRES,
        schema.DIM_COLLECTIONS,
        schema.DIM_COMPANIES,
    )
    warehouse.prepare(*dimensions, schema.FACT_STREAMING)
    people = warehouse.table(schema.DIM_PEOPLE)
    cast = warehouse.links(schema.CAST)
    links_by_role = {
        "directors": warehouse.links(schema.DIRECTORS),
        "producers": warehouse.links(schema.PRODUCERS),
        "lead_actors": cast.filter(f"cast_order <= {MAX_LEAD_CAST_ORDER}"),
    }
    credits = union_all(
        links.selectExpr("movie_id", f"'{role}' AS list", "person_id")
        for role, links in links_by_role.items()
    )
    sources = (
        (warehouse.named_links(schema.GENRES), "'genres'", "genre_name"),
        (warehouse.named_links(schema.COLLECTIONS), "'franchises'", "collection_name"),
        (warehouse.named_links(schema.COMPANIES), "'studios'", "company_name"),
        (skew_safe_join(credits, people, ["person_id"]), "list", "person_name"),
        (matched_offers(warehouse), "'platforms'", "platform_name"),
    )
    names = union_all(
        links.selectExpr("movie_id", f"{tag} AS list", f"{name} AS name")
        for links, tag, name in sources
    )
    name_lists = names.groupBy("movie_id").agg(
        *(
            F.expr(f"collect_set(name) FILTER (WHERE list = '{column}') AS {column}")
            for column in _PROFILE_LISTS
        )
    )
    cast_sizes = cast.groupBy("movie_id").agg(F.expr("count(*) AS cast_size"))
    scores = (
        warehouse.table(schema.FACT_STREAMING)
        .groupBy("movie_id")
        .agg(F.expr("max(rt_score) AS best_rt_score"))
    )
    return (
        warehouse.movies.join(name_lists, "movie_id", "left")
        .join(cast_sizes, "movie_id", "left")
        .join(scores, "movie_id", "left")
        .selectExpr(
            "movie_id",
            "title",
            YEAR,
            "profit",
            *(
                f"nullif(array_join(sort_array({column}), '|'), '') AS {column}"
                for column in _PROFILE_LISTS
            ),
            "coalesce(cast_size, 0) AS cast_size",
            "double(best_rt_score) AS best_rt_score",
        )
    )
