"""Quality reports on catalog-to-movie linking: match rate, ambiguous keys and fuzzy matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.cleaning.catalog import MATCH_KEY, PLATFORMS, unmatched_rows
from reelmart.functions.text import letters_and_digits
from reelmart.operators.edit_join import edit_distance_join
from reelmart.operators.keys import skew_safe_join
from reelmart.session import run_concurrently
from reelmart.sources.scratch import checkpoint
from reelmart.warehouse.schema import FACT_STREAMING
from reelmart.warehouse.star import Warehouse

# Minimum lengths of a normalized catalog title for edit distances of 1 and 2 to be allowed.
EDIT_THRESHOLDS = (5, 10)
MAX_YEAR_GAP = 1


def _count_movies_per_key(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(*MATCH_KEY).agg(
        F.expr("count(*) AS movie_count"),
        F.expr("min_by(movie_id, movie_order) AS first_movie_id"),
    )


def validation_summary(catalog: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row with the linked catalog's match rate, completeness and platform totals.

    A title that matches several movies counts once per match. Rows are weighted by their match
    count to avoid materializing the join fan-out.
    """
    weighted = skew_safe_join(
        catalog, _count_movies_per_key(candidates), MATCH_KEY, "left"
    )

    def weighted_count(condition: str) -> str:
        return f"coalesce(sum(coalesce(movie_count, 1) * int({condition})), 0)"

    total_sql = weighted_count("true")
    matched_sql = weighted_count("movie_count IS NOT NULL")
    return weighted.selectExpr(
        f"{total_sql} AS total_rows",
        f"{matched_sql} AS matched_rows",
        f"{total_sql} - {matched_sql} AS unmatched_rows",
        f"double(bround(try_divide(CAST(100 * {matched_sql} AS DECIMAL(19, 0)), {total_sql}), 1)) AS match_pct",
        f"{weighted_count('rt_score IS NOT NULL')} AS with_score",
        f"{weighted_count('age_rating IS NOT NULL')} AS with_age_rating",
        f"{weighted_count('platform_count = 1')} AS on_one_platform",
        f"{weighted_count('platform_count >= 2')} AS on_several_platforms",
        *(
            f"{weighted_count(platform.flag)} AS {platform.flag.removeprefix('on_')}_total"
            for platform in PLATFORMS
        ),
    )


def unmatched_sample(
    catalog: DataFrame, candidates: DataFrame, n: int = 10
) -> DataFrame:
    """Return the first ``n`` catalog rows that match no movie."""
    return (
        unmatched_rows(catalog, candidates)
        .select("row_no", "title", "release_year")
        .orderBy("row_no")
        .limit(n)
    )


def ambiguous_match_keys(catalog: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return match keys shared by several movies, with the selected movie and the affected catalog row count."""
    catalog_counts = catalog.groupBy(*MATCH_KEY).agg(F.expr("count(*) AS catalog_rows"))
    ambiguous_keys = _count_movies_per_key(candidates).filter("movie_count >= 2")
    return ambiguous_keys.join(catalog_counts, list(MATCH_KEY), "left").fillna(
        0, "catalog_rows"
    )


def fuzzy_link_unmatched(warehouse: Warehouse) -> DataFrame:
    """Fuzzy-match unlinked titles to movies, tolerating typos, punctuation and a one-year difference.

    Titles are normalized to letters and digits. The best candidate is chosen by edit distance,
    then year gap, then movie id; ``candidate_count`` is the total number of candidates.
    """

    def normalize_titles(df: DataFrame, id_column: str) -> DataFrame:
        normalized = df.select(
            id_column,
            letters_and_digits("title").alias("text"),
            F.expr("int(release_year) AS year"),
        )
        return normalized.filter("text != '' AND year IS NOT NULL")

    unlinked = normalize_titles(
        warehouse.table(FACT_STREAMING).filter("movie_id IS NULL"), "streaming_id"
    )
    # Deduplicate on text and year so that each combination is compared only once.
    distinct_movies = (
        normalize_titles(warehouse.movies, "movie_id")
        .groupBy("text", "year")
        .agg(F.expr("min(movie_id) AS movie_id"), F.expr("count(*) AS copies"))
    )
    titles, movies = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(unlinked),
        lambda: checkpoint(distinct_movies),
    )
    year_range_sql = (
        f"explode(sequence(year - {MAX_YEAR_GAP}, year + {MAX_YEAR_GAP})) AS year"
    )
    search_keys = (
        titles.select("text", "year")
        .distinct()
        .selectExpr("text", "year AS title_year", year_range_sql)
    )
    matches = edit_distance_join(search_keys, movies, "year", EDIT_THRESHOLDS)
    best_matches = matches.groupBy("text", F.expr("title_year AS year")).agg(
        F.expr(
            "min(struct(edit_distance, abs(year - title_year) AS year_gap, movie_id)) AS best"
        ),
        F.expr("sum(copies) AS candidate_count"),
    )
    return skew_safe_join(titles, best_matches, ["text", "year"]).selectExpr(
        "streaming_id",
        "best.movie_id",
        "best.edit_distance",
        "best.year_gap",
        "candidate_count",
    )
