import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from cinelake.functions import lists, literals, text
from tests import brute_force
from tests.support import collect_rows

FIELDS = {"id": "bigint", "name": "string"}

# Synthetic edge cases, including deliberately malformed literals.
EDGE_CASES = [
    *(
        None,
        "",
        "0.065",
        "None",
        "[]",
        "{}",
        "[{}]",
        "[None]",
        "[[]]",
        "{'a'}",
        "[,]",
        "['x']",
    ),
    "{'id': 1, 'name': \"O'Hara None\", 'poster_path': None}",
    """{"id": -2, "name": "say \\"hi\\"",}""",
    r"{'name': 'a\xa0bé\U0001F3AC\101\0\t\n\a\v\d\\x41\8﻿'}",
    r"{'name': '﻿x\\'}",
    r"{'name': '\xZZ'}",
    r"{'name': '\U00110000'}",
    "{'name': 'line\\\nend'}",
    "{'name': 'line\nend'}",
    "{'id': '1', 'name': 5}",
    "{'id': 1.0, 'name': True}",
    "{'id': True, 'name': ['x']}",
    "{'id': 1e3, 'name': null}",
    "{'id': 007, 'name': 'x'}",
    "{'id': 9223372036854775808, 'name': 'first', 'name': 'last'}",
    "{'note': \"'name': 'decoy'\", 'inner': {'name': 'decoy', 'more': [1, (2, {})]}, 3: 4}",
    "[{'name': '}, {'}, {'id': 2, 'name': '', 'inner': {'id': 9}} , ]",
    " [ { 'id' : 1 ,\n 'name' : 'x' } ] ",
    "[{'id': 1, 'name': 'x'}",
    "[{'id': 1} {'id': 2}]",
    "[{'id': 1}, 2]",
    "[{'id': 1}] x",
    "{u'name': u'A', r'id': 0x10}",
    r"[{'name': 'a' 'b\N{EM DASH}', 'id': 1_000}, {'name': b'x'}] # note",
    "{'name': 'deep', 'x': " + "[" * 60 + "]" * 60 + "}",
    "{'name': 'A', 'x': [1 2}}",
    "{'name': 'A', 'x': [1, 2)}",
    "{'name': 'A\0'}",
    "\v{'name': 'A'}",
    repr([{"id": n, "name": "long " * 50} for n in range(3000)]),
    repr({"name": "\xa0'" * 50_000}),
]

scalars = (
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False) | st.text()
)
records = st.dictionaries(
    st.sampled_from(["id", "name", "other"]), scalars | st.lists(scalars)
)
whole = (records | st.lists(records, max_size=3)).map(repr)
truncated_literals = st.tuples(whole, st.integers(1, 20)).map(
    lambda pair: pair[0][: -pair[1]]
)


def assert_matches_reference(spark, texts):
    df = spark.createDataFrame([(cell,) for cell in texts], "cell string").select(
        "cell",
        literals.record("cell", FIELDS).alias("one"),
        literals.parse_record_list("cell", FIELDS).alias("many"),
    )
    for row in collect_rows(df):
        assert row["one"] == brute_force.parse_struct(row["cell"], FIELDS), row["cell"]
        assert row["many"] == brute_force.parse_struct_list(row["cell"], FIELDS), row[
            "cell"
        ]


def test_edge_case_parsing_matches_python(spark):
    assert_matches_reference(spark, EDGE_CASES)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(whole | truncated_literals, min_size=40, max_size=40))
def test_generated_literal_parsing_matches_python(spark, texts):
    assert_matches_reference(spark, texts)


def test_to_json_converts_literals_or_returns_null(spark):
    expected = {"{'a': (1, u'b' 'c', None)}": {"a": [1, "bc", None]}, "0x10": 16}
    unconvertible = [None, "[1", "{1, 2}", "1e999", "open('x')"]
    df = spark.createDataFrame(
        [(cell,) for cell in [*expected, *unconvertible]], "cell string"
    )
    converted = dict(df.select("cell", literals.to_json("cell")).collect())
    assert {cell: json.loads(converted[cell]) for cell in expected} == expected
    assert {converted[cell] for cell in unconvertible} == {None}


def test_flat_literals_skip_python_fallback(spark, monkeypatch):
    monkeypatch.setattr(literals, "_json_text", lambda *_: '{"name": "from Python"}')
    flat_record = {
        "id": -5,
        "name": "Ka's None",
        "seen": True,
        "path": None,
        "é": "{True: 1}",
    }
    cells = [repr(flat_record), repr([flat_record, {}]), "{u'name': 'A'}"]
    df = spark.createDataFrame([(cell,) for cell in cells], "cell string")
    names, json_strings = zip(
        *df.select(
            literals.record("cell", FIELDS)["name"], literals.to_json("cell")
        ).collect()
    )
    assert names == ("Ka's None", None, "from Python")
    assert list(map(json.loads, json_strings)) == [
        flat_record,
        [flat_record, {}],
        {"name": "from Python"},
    ]


def test_decodes_legacy_list_format(spark):
    expected = {
        "[]": [],
        "['Drama', 'Crime']": ["Drama", "Crime"],
        "[Drama, Space Opera]": ["Drama", "Space Opera"],
        "['a, b', '', '\\', 'x\ny]']": ["a, b", "", "\\", "x\ny]"],
        "[ a,b, , it's]": [" a,b", "", "it's"],
        **dict.fromkeys(
            [None, "", "['a', 'b", "['it's']", "['a','b']", "['a']\n", "Drama", "[']"]
        ),
    }
    df = spark.createDataFrame([(cell,) for cell in expected], "cell string")
    assert dict(df.select("cell", lists.decode_legacy("cell")).collect()) == expected


def test_extracts_tokens_and_terms(spark):
    expected = {
        None: ([], None),
        "": ([""], []),
        "Don't  look. ": (["Don_t", "", "look.", ""], ["don", "look"]),
        "ΟΔΟΣ\ta_1 été": (["ΟΔΟΣ\ta_1", "été"], ["οδος", "a_1", "té"]),
    }
    df = spark.createDataFrame([(cell,) for cell in expected], "cell string")
    rows = df.select("cell", text.tagline_tokens("cell"), text.terms("cell")).collect()
    assert {cell: (tokens, terms) for cell, tokens, terms in rows} == expected
