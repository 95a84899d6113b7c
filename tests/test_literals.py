"""Tests for decoding strings that contain Python literals. The malformed inputs are synthetic."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelmart.functions.literals import decode_list, decode_record, is_literal
from tests.support import evaluate

FIELDS = {"id": int, "name": str}
BLANK = (None, None)

LIST_CASES = {
    "[]": [],
    "[{}]": [BLANK],
    """[{'id': 1, 'name': "O'Neil", 'photo': None}]""": [(1, "O'Neil")],
    "[{'name': 'None', 'id': -2}, {'id': 3, 'name': 'a: None, b'}]": [
        (-2, "None"),
        (3, "a: None, b"),
    ],
    r"[{'name': 'A\xa0B\t\'\\'}, {'name': '\\xa0'}]": [
        (None, "A\xa0B\t'\\"),
        (None, "\\xa0"),
    ],
    r"[{'name': '\U0001f39e\101\d\/'}]": [(None, "\N{FILM FRAMES}A\\d\\/")],
    """[{'note': "'id': 9, 'name': 'x'}, {", 'id': 1}]""": [(1, None)],
    "[{'note': 'a, ', 'id': 1, 'b': '}, {', 'name': ', '}]": [(1, ", ")],
    "[{'cast_id': 9, 'nickname': 'x'}]": [BLANK],
    "[{'id': '007', 'name': 7}, {'id': 1.0}, {'id': True}, {'id': '-1'}, {'id': ' 1'}]": [
        (7, None),
        *[BLANK] * 4,
    ],
    f"[{{'id': {2**63 - 1}}}, {{'id': {2**63}}}]": [(2**63 - 1, None), BLANK],
    "[{'aliases': [{'id': 9, 'name': 'x'}], 'adult': False}]": [BLANK],
    "[{'id': 1, 'id': 2, 'name': 'a', 'name': None}]": [(2, None)],
    '[{"id": 1, "name": ""}]': [(1, "")],
    "[1, None, 'x', [], {'id': 2}]": [BLANK, BLANK, BLANK, (2, None)],
    "\n [\r\n {'id': 1,},\n] ": [(1, None)],
    **dict.fromkeys(
        [
            None,
            "",
            "N/A",
            "None",
            "False",
            "{'id': 1}",
            "[{'id': 1,",
            "[{'id': 1}] x",
            "[{'id': 1}]]",
        ]
    ),
    **dict.fromkeys(
        [
            "[{'id': null}]",
            "[{'id': 01}]",
            "[{'name': 'a\nb'}]",
            r"[{'name': '\xZ'}]",
            "[,]",
            "[" * 500,
        ]
    ),
    **dict.fromkeys(
        [
            "[{'id': 1}{'id': 2}]",
            "[{'id': 1'name': 'a'}]",
            "[, {'id': 1}]",
            "[{'id': 1}, ",
        ]
    ),
}
RECORD_CASES = {
    "{'id': 5, 'name': 'Saga', 'poster': None}": (5, "Saga"),
    " {'name': 'Saga', 'id': '5',} ": (5, "Saga"),
    "{}": BLANK,
    **dict.fromkeys(
        [None, "", "0.06", "None", "[{'id': 1}]", "{bad", "{1}", "{'id': 1}, {'id': 2}"]
    ),
}


def _to_id_name_pair(record):
    return record and (record["id"], record["name"])


def _decode_lists(spark, literals):
    return [
        records and list(map(_to_id_name_pair, records))
        for records in evaluate(spark, decode_list("cell", FIELDS), literals)
    ]


def test_decodes_lists(spark):
    assert (
        dict(zip(LIST_CASES, _decode_lists(spark, LIST_CASES), strict=True))
        == LIST_CASES
    )


def test_decodes_records(spark):
    assert list(
        map(
            _to_id_name_pair,
            evaluate(spark, decode_record("cell", FIELDS), RECORD_CASES),
        )
    ) == list(RECORD_CASES.values())


def test_is_literal_is_consistent_with_decoding(spark):
    for literal_type, cases in ((list, LIST_CASES), (dict, RECORD_CASES)):
        validity_flags = evaluate(spark, is_literal("cell", literal_type), cases)
        assert list(map(bool, validity_flags)) == [
            decoded is not None for decoded in cases.values()
        ]


def test_decodes_very_long_literals(spark):
    records = [{"id": n, "name": f"it's {n}", "photo": None} for n in range(30_000)]
    records.append({"id": 0, "name": "\t:" * 30_000})
    assert _decode_lists(spark, [repr(records)]) == [
        list(map(_to_id_name_pair, records))
    ]


_TRICKY_FRAGMENTS = [
    "'",
    '"',
    "\\",
    "x",
    "u",
    "a0",
    ": None",
    "None",
    "'id': 5",
    ", ",
    "{",
    "}",
    "]",
    "\xa0",
    "\n",
    "\t",
    "é",
]
_TEXT_STRATEGY = st.one_of(
    st.lists(st.sampled_from(_TRICKY_FRAGMENTS), max_size=5).map("".join),
    st.text(max_size=5),
)
_VALUE_STRATEGY = st.one_of(_TEXT_STRATEGY, st.none(), st.integers(-(2**63), 2**63 - 1))
_RECORD_STRATEGY = st.fixed_dictionaries(
    {
        "before": _VALUE_STRATEGY,
        "id": st.integers(0, 10**6),
        "name": _TEXT_STRATEGY,
        "after": _VALUE_STRATEGY,
    }
)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(_RECORD_STRATEGY, min_size=1, max_size=2), min_size=60, max_size=60
    )
)
def test_records_round_trip_through_repr(spark, record_lists):
    assert _decode_lists(spark, map(repr, record_lists)) == [
        list(map(_to_id_name_pair, records)) for records in record_lists
    ]
