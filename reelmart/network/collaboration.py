"""Analyses of the collaboration graph built from movie credits. People are identified by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.graphs import connected_components, distances, page_rank
from reelmart.operators.keys import skew_safe_join
from reelmart.operators.set_join import find_similar_sets
from reelmart.sources.scratch import checkpoint, stage
from reelmart.warehouse.schema import CAST, COMPANIES, DIM_COMPANIES, DIM_PEOPLE
from reelmart.warehouse.star import Warehouse

# 2^13 registers give a standard error near 1%, and small sets are counted almost exactly.
_SKETCH_BITS = 13


def _to_memberships(credits: DataFrame) -> DataFrame:
    return credits.selectExpr("movie_id AS grp", "person_id AS member")


def collaboration_components(warehouse: Warehouse) -> DataFrame:
    """Return each credited person's connected component, keyed by its minimum person id, with people and movie counts."""
    credits, _ = stage(_to_memberships(warehouse.credits))
    # Everyone credited on a movie is in the same component, so count each movie once, under its minimum person id.
    movie_counts = (
        credits.groupBy("grp")
        .agg(F.expr("min(member) AS member"))
        .groupBy("member")
        .agg(F.expr("count(*) AS led"))
    )
    people = checkpoint(
        connected_components(credits).join(movie_counts, "member", "left")
    )
    components = people.groupBy("component").agg(
        F.expr("min(member) AS component_id"),
        F.expr("count(*) AS component_people"),
        F.expr("sum(led) AS component_movies"),
    )
    return skew_safe_join(
        people.selectExpr("member AS person_id", "component"), components, ["component"]
    ).drop("component")


def people_influence_rank(warehouse: Warehouse) -> DataFrame:
    """Compute each credited person's PageRank in the bipartite graph of people and movies, to within 1%."""
    scores = page_rank(_to_memberships(warehouse.credits)).toDF(
        "person_id", "movies", "influence"
    )
    scores_with_names = scores.join(warehouse.table(DIM_PEOPLE), "person_id")
    return scores_with_names.select("person_id", "person_name", "movies", "influence")


def degrees_of_separation(
    warehouse: Warehouse, centre_id: int | None = None
) -> DataFrame:
    """Compute each actor's co-star distance from ``centre_id`` (default: most-credited actor); null if unreachable."""
    cast, _ = stage(_to_memberships(warehouse.table(CAST)))
    actors = cast.groupBy("member").count()
    if centre_id is None:
        most_credited = actors.orderBy(F.desc("count"), "member").first()
        centre_id = most_credited.member if most_credited else 0
    return actors.join(distances(cast, centre_id), "member", "left").selectExpr(
        "member AS person_id", f"{centre_id}L AS centre_id", "distance AS separation"
    )


def similar_cast_movies(
    warehouse: Warehouse, min_jaccard: float = 0.5, min_cast: int = 3
) -> DataFrame:
    """Find all movie pairs with high cast Jaccard similarity: likely duplicates, or sequels outside a franchise."""
    cast, _ = stage(_to_memberships(warehouse.table(CAST)))
    pairs = find_similar_sets(cast, min_jaccard, min_cast)
    return pairs.toDF("movie_id_a", "movie_id_b", "shared_actors", "jaccard")


def approx_studio_talent_reach(warehouse: Warehouse) -> DataFrame:
    """Estimate the number of distinct people each studio has worked with.

    Builds one HyperLogLog sketch of people per movie, then merges the sketches by studio.
    This avoids materializing studio-person pairs and limits aggregation state to a few kilobytes per group.
    """
    warehouse.prepare(DIM_COMPANIES, DIM_PEOPLE)
    sketches = warehouse.credits.groupBy("movie_id").agg(
        F.hll_sketch_agg("person_id", _SKETCH_BITS).alias("people")
    )
    approx_people = F.expr(
        "hll_sketch_estimate(hll_union_agg(people)) AS approx_people"
    )
    studios = (
        skew_safe_join(warehouse.links(COMPANIES), sketches, ["movie_id"])
        .groupBy("company_id")
        .agg(F.expr("count(*) AS credited_movies"), approx_people)
    )
    return warehouse.table(DIM_COMPANIES).join(studios, "company_id")
