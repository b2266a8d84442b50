import random
from itertools import combinations

from edgewright.quality.same_names import merge_same_names
from edgewright.quality.similar_names import find_one_edit_pairs
from edgewright.schemas import KEY_LISTS
from tests.support import (
    to_multiset,
    make_entities_df,
    relation,
    make_relations_df,
    table,
)


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_one_edit_pairs_match_brute_force(spark, as_at_scale):
    rng = random.Random(0)
    names = {
        "".join(rng.choices("a\U0001f9ec", k=rng.randint(7, 10))) for _ in range(300)
    }
    long_name = "".join(rng.choices("abc", k=1500))
    for position in (0, 154, 155, 156, 750, 1499):
        names |= {
            long_name[:position] + edit + long_name[position + 1 :]
            for edit in ("", "x", "xy")
        }
    nodes_df = table(
        spark,
        "id bigint, name string, label string",
        [(1, name, "Drug") for name in names],
    )
    eligible_names = sorted(name for name in names if len(name) >= 8)
    expected = [
        pair for pair in combinations(eligible_names, 2) if one_edit_apart(*pair)
    ]
    assert to_multiset(
        find_one_edit_pairs(nodes_df).select("name_a", "name_b")
    ) == to_multiset(expected)


def test_merge_is_transitive_and_remaps_all_relation_keys(spark, tmp_path):
    entities_df = make_entities_df(
        spark,
        *[
            (1, "Alpha", "Drug"),
            (2, " alpha", "DRUG"),
            (2, "beta", "Drug"),
            (3, "Beta", "Drug"),
        ],
        *[
            (4, "alpha", "Protein"),
            (5, "NA", "Drug"),
            (6, "NA", "Drug"),
            (7, None, None),
        ],
    )
    relations_df = make_relations_df(
        spark,
        relation(1, inkey=[3, None, 3], outkey=[], inoutkey=None),
        relation(2, 4, 2),
    )
    merged_df = merge_same_names(entities_df, relations_df, str(tmp_path))
    singletons = [(node_id, node_id, 1, 0) for node_id in (4, 5, 6, 7)]
    assert to_multiset(merged_df) == to_multiset(
        [(1, 1, 3, 0), (2, 1, 3, 1), (3, 1, 3, 1), *singletons]
    )
    remapped_df = spark.read.parquet(f"{tmp_path}/relations").select("id", *KEY_LISTS)
    assert to_multiset(remapped_df) == to_multiset(
        [(1, [1, None, 1], [], None), (2, [4], [1], None)]
    )
