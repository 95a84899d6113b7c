"""Load people and cast data from TSV files. TSV is used because names contain commas and quotes."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.keys import skew_safe_join
from reelmart.sources.delimited import load_typed_tsv
from reelmart.warehouse.schema import CAST, DIM_PEOPLE


def load_named_cast(spark: SparkSession, location: str) -> DataFrame:
    """Every row of ``bridge_movie_cast.tsv`` with its person's name from ``dim_people.tsv``."""
    people_df, cast_df = (
        load_typed_tsv(spark, location, table.name, table.schema)
        for table in (DIM_PEOPLE, CAST)
    )
    joined_df = skew_safe_join(cast_df, people_df, ["person_id"], "left")
    return joined_df.select(
        "movie_id", "person_id", "person_name", "character_name", "cast_order"
    )
