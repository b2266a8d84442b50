import random
from itertools import groupby

from edgewright.operators.changes import build_entity_history, get_latest_changes
from edgewright.schemas import ENTITY_CHANGE_SCHEMA
from tests.support import timestamp_at, to_multiset, table


def test_latest_change_breaks_ties_by_change_id_and_ignores_log_time(spark):
    changes = [
        (n, timestamp_at(hour), timestamp_at(9 - n), "update", 1, None, None)
        for n, hour in [(1, 5), (2, 5), (3, 4)]
    ]
    latest = get_latest_changes(table(spark, ENTITY_CHANGE_SCHEMA, changes))
    assert to_multiset(latest.select("id", "change_id")) == to_multiset([(1, 2)])


def reference_version_history(changes):
    sorted_changes = sorted(
        set(changes), key=lambda change: (change[4], change[1], change[0])
    )
    for entity_id, entity_changes in groupby(
        sorted_changes, key=lambda change: change[4]
    ):
        versions, state = [], None
        for _, changed_at, _, op, _, *attributes in entity_changes:
            new_state = None if op == "delete" else attributes
            if new_state != state and state is not None:
                versions[-1][-1] = changed_at
            if new_state != state and new_state is not None:
                versions.append(
                    [entity_id, len(versions) + 1, *attributes, changed_at, None]
                )
            state = new_state
        yield from versions


def test_entity_history_matches_reference_with_skewed_ids(spark, as_at_scale):
    rng = random.Random(0)
    changes = [
        (
            change_id,
            timestamp_at(rng.randrange(40)),
            timestamp_at(0),
            rng.choice(["update", "update", "delete"]),
            rng.choice([1, 2, 2, 2, 2, 3]),
            rng.choice(["a", None]),
            None,
        )
        for change_id in range(300)
    ]
    versions = build_entity_history(
        table(spark, ENTITY_CHANGE_SCHEMA, changes + changes[:50])
    )
    assert to_multiset(versions) == to_multiset(reference_version_history(changes))
