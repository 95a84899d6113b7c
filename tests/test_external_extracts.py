"""Tests for loading extracts written by external tools. All files, including the malformed ones, are synthetic."""

import csv

import pytest

from reelmart.cleaning.extracts import EXTRACTS
from reelmart.plans.loading import EXTRACT_BY_TABLE, load_external_extracts
from reelmart.sources.delimited import load_external_files
from tests.support import measure_records_read, collect_sorted_rows

BIG_ID = 2**53 + 1
RECORDS = {
    "movies_clean": [
        {"movie_id": f"{BIG_ID}.0", "title": "Up", "release_year": "2009.0"},
        {"movie_id": BIG_ID},
    ],
    "fact_streaming_movies": [
        {"streaming_id": "12.0", "movie_id": f"{BIG_ID}.0"},
        {"streaming_id": 13, "movie_id": 5},
    ],
}
TSV_FILES = {
    "dim_people.tsv/part 10": "people_id\tpeople_name\n7.0\tLater\n",
    "dim_people.tsv/part 9": 'people_id\tpeople_name\n7.0\t"Ed", Jr.\n7\tSecond\n\t\n',
    "bridge_movie_cast.tsv": "person_id\tmovie_id\tcharacter_name\tcast_order\n"
    + f"7\t{BIG_ID}.0\t\t0.0\n8\t{BIG_ID}\tx\t1\n",
}


def test_loads_decimal_formatted_integers_and_tsv_files(spark, tmp_path):
    for name in set(EXTRACT_BY_TABLE.values()) - {"dim_people", "bridge_movie_cast"}:
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(
                file, EXTRACTS[name].columns, quoting=csv.QUOTE_ALL, lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(RECORDS.get(name, []))
    (tmp_path / "dim_people.tsv").mkdir()
    for name, text in TSV_FILES.items():
        (tmp_path / name).write_text(text)

    audit_df = load_external_extracts(
        spark, str(tmp_path), str(tmp_path / "warehouse"), "external"
    )
    assert collect_sorted_rows(
        audit_df.filter("offered_rows > 0"), "table_name", "offered_rows", "loaded_rows"
    ) == [
        ("bridge_movie_cast", 2, 1),
        ("dim_people", 4, 1),
        ("fact_movies", 2, 1),
        ("fact_streaming_movies", 2, 2),
    ]
    assert collect_sorted_rows(
        spark.table("external.fact_movies"), "movie_id", "title", "release_year"
    ) == [(BIG_ID, "Up", 2009)]
    assert collect_sorted_rows(spark.table("external.dim_people")) == [(7, '"Ed", Jr.')]
    assert collect_sorted_rows(spark.table("external.bridge_movie_cast")) == [
        (BIG_ID, 7, None, 0)
    ]
    assert collect_sorted_rows(
        spark.table("external.fact_streaming_movies"), "match_status"
    ) == [("matched",), ("unmatched",)]


def _write_extracts(directory, cast_lines):
    """Write extracts containing movie 1, person 7 and the given cast lines. All other extracts are empty."""
    for name in set(EXTRACT_BY_TABLE.values()) - {"bridge_movie_cast"}:
        line = {"movies_clean": "1.0" + "," * 18 + "\n", "dim_people": "7.0,Ann\n"}.get(
            name, ""
        )
        (directory / f"{name}.csv").write_text(
            ",".join(EXTRACTS[name].columns) + "\n" + line
        )
    header = "\t".join(EXTRACTS["bridge_movie_cast"].columns)
    (directory / "bridge_movie_cast.tsv").write_text(
        "\n".join([header, *cast_lines, ""])
    )


def test_cast_extract_is_parsed_once_per_load_and_not_cached_across_loads(
    spark, tmp_path
):
    def load():
        return load_external_extracts(
            spark, str(tmp_path), str(tmp_path / "warehouse"), "parsed_once"
        )

    cast_lines = [
        "1.0\t7.0\tFirst\t0.0",
        "1\t\t\t",
        "2\t7\t\t",
        "1\t8\t\t",
        *["1\t7\tLater\t1"] * 5_000,
    ]
    _write_extracts(tmp_path, cast_lines)
    audit_df, records_read = measure_records_read(spark, load)
    assert ("bridge_movie_cast", 5_004, 1, 5_000, 0, 2, 1) in collect_sorted_rows(
        audit_df
    )
    assert len(cast_lines) < records_read < 1.5 * len(cast_lines)

    _write_extracts(tmp_path, ["1\t7\tBroken\t0.5"])
    with pytest.raises(Exception, match="cast_order cannot be read as int"):
        load()
    assert collect_sorted_rows(spark.table("parsed_once.bridge_movie_cast")) == [
        (1, 7, "First", 0)
    ]


def test_ignores_unparseable_value_in_overwritten_column(spark, tmp_path):
    _write_extracts(tmp_path, [])
    (tmp_path / "bridge_movie_platforms.csv").write_text(
        "streaming_id,movie_id,platform_id\n5,nan,1\n"
    )
    audit_df = load_external_extracts(
        spark, str(tmp_path), str(tmp_path / "warehouse"), "replaced"
    )
    assert ("bridge_movie_platforms", 1, 0, 0, 0, 1, 0) in collect_sorted_rows(audit_df)


@pytest.mark.parametrize(
    ("name", "content", "error"),
    [
        ("other.csv", "id,text\n", "neither texts.csv nor texts.tsv"),
        ("texts.csv", "id,text,more\n", "3 columns instead of 2"),
        ("texts.tsv", "id\ttext\n1\ta\tb\n", "wrong number of columns"),
        ("texts.csv", "id,text\n1.5,a\n", "texts.id cannot be read as bigint: 1.5"),
    ],
)
def test_raises_on_missing_or_malformed_files(spark, tmp_path, name, content, error):
    (tmp_path / name).write_text(content)
    with pytest.raises(Exception, match=error):
        load_external_files(
            spark, str(tmp_path), "texts", "id bigint, text string", "place"
        ).collect()
