"""Sample tables extended with synthetic, deliberately corrupted edge-case rows."""

import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from edgewright.schemas import PROPERTIES, RAW_LAYOUTS
from tests.support import timestamp_at

NODE_IDS = [-(2**63), -(2**53) - 1, -1, 0, 1, 2, 3, 5, 7, 2**53 + 1, 2**63 - 1]
RELATION_IDS = [-(2**63), 2**63 - 1, *range(-60, 60)]
TEXTS = [
    *("", " ", "_", "NA", " None ", "N/A, Phase 2", "Phase 3", "a, b", "a", "b", "A"),
    *("positive", "\tNegative\xa0", "negative", "is-a", "IS_A", "is_a", " part-of "),
    *(
        '"',
        '""',
        '"open',
        'mid"dle',
        "a|b",
        "x\ny",
        "x\r\ny",
        "x\r",
        "\\",
        '\\"',
        "#x",
        "a\x00b",
    ),
    *("\U0001f9ec", "～", "a;b;;c;;;d", "../up", "long " * 80),
]
NAMES = [
    *TEXTS,
    *("aaaaaaaa", "aaaaaaaaa", "Aaaabaaa ", "aaaaaaab", "baaaaaaa", "aaaaaaa"),
    "beta|Protein\n3|gamma|Disease\r\n 4.0 |delta|\nx|y|z\n\n5|last",
]
LABELS = ["Drug", " drug", "Protein", "PROTEIN\t", "Disease", "", "None"]
NUMBERS = [*map(str, NODE_IDS), " 12 ", "12.0", "+7", "007", "3."]
JUNK_NUMBERS = ["", " ", "x", "12.6", "4.1e+18", str(2**63), str(2**31), "\x0112", "٣"]
BROKEN_RECORDS = [
    "",
    " ",
    '"',
    '1|"a"b|c',
    '1|"open|c',
    "1|a\n2|b",
    "1|a|b\r",
    "\ufeff1|a|b",
]


class EdgeCaseRowGenerator:
    """Generate random rows from small value pools to force key collisions and rule interactions."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def maybe(self, values: list, null_share: float = 0.15):
        return None if self.random.random() < null_share else self.random.choice(values)

    def key_list(self, null_share: float) -> list | None:
        length = self.maybe([0, 1, 1, 1, 2, 2, 3], null_share)
        return (
            None
            if length is None
            else [self.maybe(NODE_IDS, 0.1) for _ in range(length)]
        )

    def relation(self, id: int) -> dict:
        null_share = self.random.choice([0.05, 0.05, 0.9])
        control_type = self.maybe(TEXTS)
        return {
            "id": id,
            "inkey": self.key_list(null_share),
            "outkey": self.key_list(null_share),
            "inoutkey": self.key_list(0.1),
            "controltype": control_type,
            "relationship": self.maybe(
                [control_type, control_type, "is-a", "Member-Of"]
            ),
            "attributes": self.maybe([id, id, 1]),
            "num_refs": self.maybe([0, 0, 1, 40000, 2**31 - 1]),
        }

    def evidence(self) -> dict:
        null_share = self.random.choice([0.4, 0.95, 1.0])
        properties = {name: self.maybe(TEXTS, null_share) for name in PROPERTIES}
        return {"id": self.maybe([*RELATION_IDS, *[7] * 60], 0.03), **properties}

    def entity(self, null_share: float = 0.1) -> dict:
        id = self.maybe(NODE_IDS[1:], null_share)
        return {"id": id, "name": self.maybe(NAMES), "nodetype": self.maybe(LABELS)}

    def change(self, change_id: int, row: dict) -> dict:
        timestamps = {
            name: timestamp_at(self.random.randrange(6))
            for name in ("changed_at", "logged_at")
        }
        op = self.random.choice(["insert", "insert", "update", "delete", "DELETE"])
        return {"change_id": change_id, "op": op, **timestamps, **row}

    def event(self, event_id: int) -> dict:
        found_at = self.maybe(
            [timestamp_at(0), timestamp_at(0.999), timestamp_at(1), timestamp_at(23.5)]
        )
        logged_at = self.random.choice(
            [
                timestamp_at(0.5),
                timestamp_at(24),
                timestamp_at(24.001),
                timestamp_at(90),
            ]
        )
        return {
            "event_id": event_id,
            "found_at": found_at,
            "logged_at": logged_at,
            **self.evidence(),
        }

    def number(self) -> str:
        return self.random.choice(
            JUNK_NUMBERS if self.random.random() < 0.1 else NUMBERS
        )

    def field(self, name: str) -> str:
        if name == "inoutkey":
            text = str(
                [self.number() for _ in range(self.random.randrange(5))]
            ).replace("'", "")
        elif name in ("id", "rel_id", "src", "dst", "ref_count"):
            text = self.number()
        else:
            text = self.random.choice(TEXTS)
        must_quote = text.startswith('"') or any(char in text for char in "|\r\n")
        is_quoted = must_quote or self.random.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    def records(self, layout: tuple[str, ...]) -> list[dict]:
        well_formed = ["|".join(map(self.field, layout)) for _ in range(80)]
        raw_records = [
            *well_formed,
            *well_formed[:10],
            *BROKEN_RECORDS,
            well_formed[0] + "|",
            well_formed[1].partition("|")[2],
        ]
        self.random.shuffle(raw_records)
        return [
            {"record_id": -index, "record": record}
            for index, record in enumerate(raw_records, 1)
        ]

    def dump_line(self, line_number: int) -> dict:
        name = self.random.choice([*TEXTS, *['"open', 'shut"'] * 8])
        line = self.random.choice(
            [f"{self.number()}|{name}|None"] * 40 + BROKEN_RECORDS
        )
        return {
            "line_id": -3 * line_number,
            "file_name": self.random.choice(["", "b"]),
            "line": line,
        }

    def tables(self) -> Iterator[tuple[str, list[dict]]]:
        row_ids = range(-1, -150, -1)
        changed_ids = [*RELATION_IDS[:30], 1000, 1001]
        relation_changes = [
            self.change(n, self.relation(self.random.choice(changed_ids)))
            for n in row_ids
        ]
        entity_changes = [self.change(n, self.entity(null_share=0)) for n in row_ids]
        events = [self.event(n) for n in row_ids]
        yield "kg_control", [self.relation(id) for id in RELATION_IDS]
        yield "kg_reference", [self.evidence() for _ in range(240)]
        yield "kg_node", [self.entity() for _ in row_ids]
        yield "control_changes", relation_changes + relation_changes[:20]
        yield "node_changes", entity_changes + entity_changes[:20]
        yield "evidence_feed", events + events[:20]
        yield "node_dump_lines", [
            self.dump_line(line_number) for line_number in range(1, 200)
        ]
        for dataset, layout in RAW_LAYOUTS.items():
            yield f"raw_{dataset}", self.records(layout)


def write_edge_case_tables(sample_dir: str, out_dir: Path, seed: int = 0) -> None:
    """Copy each table from `sample_dir` to `out_dir`, appending edge-case rows."""
    for name, rows in EdgeCaseRowGenerator(seed).tables():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        extended = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(extended, out_dir / f"{name}.parquet")
