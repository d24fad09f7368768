import random

import pytest

from cinelake.functions import cells
from tests import brute_force

# Synthetic malformed and boundary cell values.
EDGE_CASES = [
    *(
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "NaN",
        "inf",
        "Infinity",
        "1f",
        "1d",
        "0x10",
        "6,4",
        "1 2",
    ),
    *(
        "5415.0",
        "12.9",
        "-12.9",
        ".5",
        "7.",
        "+7",
        "-.5",
        " 41 ",
        "\t41",
        "41\n",
        "٤١",
        "1e2",
    ),
    *(
        "9007199254740993",
        "9007199254740993.5",
        "9.007199254740993e15",
        "12." + "9" * 23,
    ),
    *(
        "9223372036854775807.9",
        "9223372036854775808",
        "-9223372036854775808",
        "-9.3e18",
    ),
    "0" * 40 + "7",
    *(
        "1e308",
        "1e309",
        "1e-400",
        "0e99999999999",
        "1e-99999999999",
        ".99999999999999999999999",
    ),
    *("1995-10-30", "1995", "1995-2", "1995-2-3", " 1995-10-30 ", "1995-10-30T25:\nx"),
    *(
        "0000-01-01",
        "0001",
        "1582-10-10",
        "1900-02-29",
        "2000-02-29",
        "1995-13",
        "1995-0-1",
    ),
    *("95-1-1", "1995-10-30x"),
    *(
        "1995-10 12:00",
        "1995T",
        "+1995",
        "19950-1-1",
        "1995-10-030",
        "1995-",
        "1995\n",
        None,
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cell_parsers_match_python_reference(spark, ansi):
    rng = random.Random(0)
    fuzz_values = [
        "".join(rng.choices("0011299+-.eE ", k=rng.randint(1, 9))) for _ in range(4000)
    ]
    dates = [
        "{:04}-{}-{}".format(*map(rng.randrange, (2100, 14, 33))) for _ in range(500)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = session.createDataFrame(
        [(cell,) for cell in EDGE_CASES + fuzz_values + dates], "cell string"
    )
    parsed_df = df.select(
        "cell", cells.number("cell"), cells.integer("cell"), cells.date("cell")
    )
    for cell, *values in zip(*parsed_df.toDF(*"abcd").toArrow().to_pydict().values()):
        expected = [
            brute_force.number(cell),
            brute_force.parse_integer(cell),
            brute_force.parse_date(cell),
        ]
        assert values == expected, repr(cell)


def test_type_inference_and_boolean_parsing(spark):
    expected = {
        None: ("empty", None),
        "  ": ("empty", None),
        "True": ("boolean", True),
        "False": ("boolean", False),
        " True": ("boolean", None),
        "true": ("text", None),
        " -12 ": ("integer", None),
        "57.0": ("decimal", None),
        "9223372036854775808": ("decimal", None),
        "1e999": ("text", None),
        "NaN": ("text", None),
        "\t": ("text", None),
    }
    df = spark.createDataFrame([(cell,) for cell in expected], "cell string")
    rows = df.select("cell", cells.kind("cell"), cells.boolean("cell")).collect()
    assert {
        cell: (inferred_type, bool_value) for cell, inferred_type, bool_value in rows
    } == expected
