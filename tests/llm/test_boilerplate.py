import random
from collections import Counter

import pytest

from edgewright.llm.boilerplate import drop_boilerplate
from edgewright.llm.expressions import ASCII_WHITESPACE
from edgewright.llm.web import extract_visible_text
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, table


def reference_remove_boilerplate(
    pages: list[tuple], max_share: float, min_pages: int
) -> list[str | None]:
    """Return the text of each `(site, text)` pair with boilerplate lines removed."""
    page_counts = Counter(site for site, _ in pages)
    doc_frequencies = Counter(
        (site, line)
        for site, text in pages
        for line in {line.strip(ASCII_WHITESPACE) for line in (text or "").split("\n")}
        - {""}
    )

    def should_keep(site: str | None, line: str) -> bool:
        count = doc_frequencies[site, line.strip(ASCII_WHITESPACE)]
        return count < min_pages or count / page_counts[site] <= max_share

    return [
        text and "\n".join(line for line in text.split("\n") if should_keep(site, line))
        for site, text in pages
    ]


@pytest.mark.parametrize(("max_share", "min_pages"), [(0.1, 2), (0.02, 5)])
def test_drop_boilerplate_matches_reference(spark, as_at_scale, max_share, min_pages):
    rng = random.Random(0)
    lines = ["", " ", "menu", " menu\r", "é", *map(str, range(60))]
    weights = [1 / (rank + 1) for rank in range(len(lines))]
    rows = [
        (
            n,
            "\n".join(rng.choices(lines, weights, k=6)),
            "en",
            rng.choice(["a", "a", "b", None]),
        )
        for n in range(300)
    ]
    rows += EDGE_CASE_DOCUMENTS
    texts = reference_remove_boilerplate(
        [(row[3], row[1]) for row in rows], max_share, min_pages
    )
    expected = make_documents_df(
        spark, [(row[0], text, *row[2:]) for row, text in zip(rows, texts)]
    )
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    cleaned = drop_boilerplate(docs, "source", max_share, min_pages)
    assert cleaned.columns == docs.columns
    assert to_multiset(cleaned) == to_multiset(with_conflicting_columns(expected))


def test_counts_lines_per_site_and_keeps_lines_at_threshold(spark):
    rows = [
        ("a", "menu\nhalf\n1"),
        ("a", "menu\nhalf\n2"),
        ("a", "menu"),
        ("a", "3\n3\n3"),
    ]
    rows += [("b", "menu\n4"), ("b", "5")]
    cleaned = drop_boilerplate(
        table(spark, "host string, text string", rows), "host", 0.5, 2
    )
    assert to_multiset(cleaned) == to_multiset(
        [("a", "half\n1"), ("a", "half\n2"), ("a", ""), *rows[3:]]
    )


def test_removes_boilerplate_from_very_long_pages(spark):
    boilerplate = generate_text(240_000, 0)
    docs = make_documents_df(spark, [(n, f"{boilerplate}\nown {n}") for n in range(5)])
    texts = drop_boilerplate(docs, "source").select("text")
    assert to_multiset(texts) == to_multiset((f"own {n}",) for n in range(5))


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(make_documents_df(spark, []), "source").collect() == []


def test_extract_visible_text_splits_lines_at_block_elements(spark):
    # Synthetic pages; the second is intentionally truncated.
    expected_by_html = {
        '<P>a <b>b</b><br>1 < 2</p><script>x="</p>"</script><!-- c --><li> </li>': "a b\n1 < 2",
        "a<style>never closed": "a",
        "": "",
        None: None,
    }
    df = table(spark, "html string", [(html,) for html in expected_by_html])
    assert (
        dict(df.select("html", extract_visible_text("html")).collect())
        == expected_by_html
    )
