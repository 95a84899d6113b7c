"""A small set of raw inputs covering edge cases. All data, including the malformed values, is synthetic."""

from tests.support import at

BIG_ID = 2**53 + 1
DRAMA = {"id": 1, "name": "Drama"}
OTHER_DRAMA = {"id": 2, "name": "Drama"}
NAMELESS = {"id": 3}
SAGA = {"id": 5, "name": "Saga"}
OTHER_SAGA = {"id": 6, "name": "Saga"}
STUDIO = {"name": 'None, "Ltd." [x]', "id": 9}


def _movie(movie_id, title, year, budget=2_000_000, revenue=5_000_000, **overrides):
    return {
        "id": movie_id,
        "title": title,
        "release_date": year and f"{year}-05-01",
        "budget": budget,
        "revenue": revenue,
        "vote_average": 6.525,
        "vote_count": 10,
        "runtime": 88.5,
        "genres": [DRAMA],
        "production_companies": [STUDIO],
        **overrides,
    }


def _actor(person_id, name, order=0, character="Lead"):
    return {
        "character": character,
        "id": person_id,
        "name": name,
        "order": order,
        "profile_path": None,
    }


def _title(streaming_id, title, year, platform_flags=(1, 0, 0, 0), **overrides):
    platforms = dict(
        zip(
            ("netflix", "hulu", "prime_video", "disney_plus"),
            platform_flags,
            strict=True,
        )
    )
    return {
        "id": streaming_id,
        "title": title,
        "release_year": year,
        **platforms,
        **overrides,
    }


MOVIES = [
    _movie(
        82663,
        "Shadowed",
        2001,
        genres=[{"id": 4, "name": "First seen in a denied movie"}],
    ),
    _movie(
        "1",
        "Twin",
        1999,
        genres=[DRAMA, OTHER_DRAMA, 7, None],
        belongs_to_collection=SAGA,
        overview='a\r\n"b"\\',
    ),
    _movie(
        "1.7",
        "Twin again",
        2000,
        genres=[{"id": 4, "name": "Later"}],
        belongs_to_collection=OTHER_SAGA,
    ),
    _movie(
        " 002",
        " TWIN\xa0",
        1999,
        revenue=1,
        belongs_to_collection={"id": 5},
        original_language="fr",
    ),
    _movie(
        "3e0",
        "Shadowed",
        2001,
        budget=0.4,
        genres=[NAMELESS],
        belongs_to_collection={"id": 8},
    ),
    _movie(
        4,
        "Undated",
        None,
        revenue="NaN",
        vote_average=None,
        belongs_to_collection=SAGA,
        overview=" ",
    ),
    _movie(
        5,
        " ",
        1985,
        budget="0",
        genres="[{'id': 1,",
        belongs_to_collection={},
        original_language="",
    ),
    _movie(
        6,
        None,
        1975,
        budget=10,
        popularity="123456789012.5",
        vote_count=99999999999,
        genres=DRAMA,
    ),
    _movie(
        BIG_ID,
        "Huge",
        2020,
        budget="2.5e6",
        revenue="2.5E8",
        belongs_to_collection={"id": 7, "name": ""},
    ),
    _movie("1997-08-20", "Torn", 1997),
    _movie(None, "No id", 1997),
    *(
        _movie(
            10 + n,
            f"Part {n}",
            2010 + n // 2,
            revenue=n * 900_000,
            vote_average=n % 7 or None,
        )
        | {"belongs_to_collection": SAGA, "genres": [DRAMA, NAMELESS]}
        for n in range(10)
    ),
]
CAST_MEMBERS = [
    _actor(30, "Same"),
    _actor(31, "Same", 2),
    _actor(23, "Late name", 1),
    _actor(32, "Unbilled", None),
]
CREW_MEMBERS = [
    {"id": 30, "name": "Same", "job": "Director"},
    {"id": 33, "name": "Named only as producer", "job": "Producer"},
    {"id": 33, "name": "", "job": "Director"},
]
CREDITS = [
    {
        "id": 1,
        "crew_members": [
            {"id": 20, "name": "As producer", "job": "Producer"},
            {"id": 21, "job": "director"},
        ],
    },
    {
        "id": 1,
        "cast_members": [
            _actor(20, "Ann\tLee", 5, ""),
            _actor(20, "Ann", 1),
            _actor(None, "Nobody"),
            3,
        ],
    },
    {
        "id": 2,
        "cast_members": [_actor("22", 'O\'Neil "None"'), _actor(23, None)],
        "crew_members": "[] x",
    },
    {"id": 82663, "cast_members": [_actor(24, "Denied")]},
    {
        "id": 999,
        "cast_members": "N/A",
        "crew_members": [{"id": 25, "name": "Lost", "job": "Director"}],
    },
    {"id": "m12", "cast_members": [_actor(26, "Never")]},
    *(
        {
            "id": 10 + n,
            "cast_members": CAST_MEMBERS,
            "crew_members": CREW_MEMBERS,
        }
        for n in range(10)
    ),
]
CATALOG = [
    _title(1, "\ttwin ", 1999, age="all", rotten_tomatoes="7 / 10"),
    _title(1, "Huge", 2020, (0, 1, 0, 0)),
    _title(2, "Twin", 1999, (1, 1, 1, 1), age="All", rotten_tomatoes="73.555/100"),
    _title(3, "Shadowed", 2001, (1, None, 0, 0), age="13+", rotten_tomatoes="73%"),
    _title(4, "undated", 0, (2, 0, 0, 1), rotten_tomatoes="1000"),
    _title(5, " ", 1985, (0, 0, 0, 0)),
    _title(6, None, 1975),
    _title(7, "", 40_000, (300, 0, 1, 0)),
    _title(None, "Huge", 2020),
    _title(BIG_ID, "HUGE", 2020, rotten_tomatoes="90/100"),
]
DUPLICATE_ID_ENTRIES = [{"id": 40}, {"id": 40, "name": "B"}]
MOVIE_UPDATES = [
    {"update_id": 1, "changed_at": at(5), "id": 1, "is_deleted": True},
    {
        "update_id": 2,
        "changed_at": at(2),
        "received_at": at(20),
        **_movie(1, "Stale", 1999),
    },
    {
        "update_id": 3,
        "changed_at": at(3),
        **_movie(2, "Loses the tie", 1990, genres=[{"id": 40, "name": "Loser"}]),
    },
    *[
        {
            "update_id": 4,
            "changed_at": at(3),
            **_movie(2, "Wins", 1991, 1, genres=DUPLICATE_ID_ENTRIES),
        }
    ]
    * 2,
    {"update_id": 5, "changed_at": at(6), "id": BIG_ID, "is_deleted": True},
    {
        "update_id": 6,
        "changed_at": at(7),
        "is_deleted": False,
        **_movie(BIG_ID, "Back", 2021, genres="oops"),
    },
    {"update_id": 7, "changed_at": at(8), **_movie(82663, "Denied", 2001)},
    {
        "update_id": 8,
        "changed_at": at(9),
        **_movie(77, "New", 2001, genres=[{"id": 40, "name": "C"}, DRAMA]),
    },
    {"update_id": 9, "changed_at": at(9), "id": 78, "is_deleted": True},
    {"update_id": 10, "changed_at": at(9), **_movie("x", "No id", 2001)},
]
CATALOG_UPDATES = [
    {"update_id": 1, "changed_at": at(5), "id": 1, "is_deleted": True},
    {
        "update_id": 2,
        "changed_at": at(2),
        "received_at": at(20),
        **_title(1, "Stale", 1999, (0, 1, 1, 0)),
    },
    {
        "update_id": 3,
        "changed_at": at(3, 23),
        "received_at": at(4, 23),
        **_title(2, "Twin", 1999, (0, 0, 0, 0)),
    },
    *[
        {
            "update_id": 4,
            "changed_at": at(3, 23),
            "received_at": at(4, 23, 1),
            **_title(2, "Huge", 2020),
        }
    ]
    * 2,
    {
        "update_id": 5,
        "changed_at": at(6),
        **_title(2, "Shadowed", 2001, (1, 1, None, 0), age="7+"),
    },
    {
        "update_id": 6,
        "changed_at": at(7),
        **_title(50, "part 3", 2011, rotten_tomatoes="5/10"),
    },
    {"update_id": 7, "changed_at": at(8), **_title(None, "Twin", 1999)},
]

EDGE_CASE_INPUTS = {
    "movies": MOVIES,
    "credits": CREDITS,
    "catalog": CATALOG,
    "movie_updates": MOVIE_UPDATES,
    "catalog_updates": CATALOG_UPDATES,
}
