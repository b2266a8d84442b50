from itertools import combinations

from edgewright.graph.communities import detect_communities
from tests.graph.brute_force import LINKS
from tests.support import to_multiset, make_pairs_df, get_operator_output_columns


def test_each_move_step_shuffles_messages_once(spark, saved):
    cliques = [*combinations(range(5), 2), *combinations(range(10, 15), 2), (0, 10)]
    actual = detect_communities(make_pairs_df(spark, cliques))
    assert to_multiset(actual) == to_multiset(
        (min_id + n, min_id, 5) for min_id in (0, 10) for n in range(5)
    )
    exchanges_per_step = [
        get_operator_output_columns(df, "Exchange")
        for df in saved
        if "share" in df.columns
    ]
    assert {
        sum("id" in columns and len(columns) > 4 for columns in exchanges)
        for exchanges in exchanges_per_step
    } == {1}


def test_skew_handling_does_not_change_communities(spark, request):
    baseline = to_multiset(detect_communities(make_pairs_df(spark, LINKS)))
    request.getfixturevalue("as_at_scale")
    assert to_multiset(detect_communities(make_pairs_df(spark, LINKS))) == baseline
