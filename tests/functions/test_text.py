import sys

import pytest

from edgewright.functions import text
from edgewright.functions.relations import split_endpoint_pair
from tests.support import to_multiset, table

CASES = {
    text.strip: {
        "\t up\xa0\u3000": "up",
        "a  b": "a  b",
        "\u200b": "\u200b",
        None: None,
    },
    text.clean_text: {
        "": None,
        "  ": "",
        "N/A": None,
        " None\n": None,
        "none": "none",
        "N/A, Phase 2": "N/A, Phase 2",
        "_": "_",
    },
    text.stated_value: {"": None, "  ": None, " NA ": None, " Lung ": "Lung"},
    text.upper_label: {" straße ": "STRASSE", "β-x": "Β-X"},
    text.fold: {" ΟΔΟΣ ": "οδος"},
    text.sanitize_rel_type: {"part-of-x": "part_of_x"},
    text.sanitize_name: {"a;b;;c;;;d": "a:b:c::d"},
    text.coerce_integer: {
        " 12 ": 12,
        "12.00": 12,
        "+12.": 12,
        "-9007199254740993": -9007199254740993,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        **dict.fromkeys(["", "x", "12.6", "4.1e+18", ".0", "1 2", "٣", "\x0112", None]),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions_return_expected_values(spark, function):
    input_df = table(spark, "cell string", [(value,) for value in CASES[function]])
    assert dict(input_df.select("cell", function("cell")).collect()) == CASES[function]


def test_whitespace_matches_python_isspace():
    characters = map(chr, range(sys.maxunicode + 1))
    assert text.WHITESPACE == "".join(filter(str.isspace, characters))


def test_distinct_string_agg_sorts_by_code_point(spark):
    values = {
        1: ["liver", "Lung", "liver", None],
        2: [None],
        3: [""],
        4: ["\U0001f9ec", "～"],
    }
    input_df = table(
        spark, "id int, organ string", [(id, v) for id in values for v in values[id]]
    )
    aggregated_df = input_df.groupBy("id").agg(text.distinct_string_agg("organ"))
    assert dict(aggregated_df.collect()) == {
        1: "Lung, liver",
        2: None,
        3: "",
        4: "～, \U0001f9ec",
    }


def test_split_endpoint_pair_parses_only_first_two_keys(spark):
    cases = [
        ("[30, 10, junk]", 30, 10),
        ("[30]", 30, None),
        ("[None, 2]", None, 2),
        ("", None, None),
    ]
    input_df = table(spark, "keys string", [case[:1] for case in cases])
    assert to_multiset(
        input_df.select("keys", *split_endpoint_pair("keys"))
    ) == to_multiset(cases)
