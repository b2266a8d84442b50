"""Remove boilerplate lines that a site repeats across its pages: menus, footers and banners.

Line frequency is computed per site, so a phrase that is common on the web is kept on a site that
uses it once. Only line hashes are shuffled, after map-side partial aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from edgewright.functions.sql_text import identifier
from edgewright.llm.expressions import ASCII_WHITESPACE, null_to_empty, sorted_contains
from edgewright.runtime.scratch import keeps_only_result, materialize
from edgewright.runtime.skew import join_lookup

# A line is boilerplate if it appears on more than MAX_SHARE of a site's pages and on at least
# MIN_PAGES of them.
MAX_SHARE = 0.02
MIN_PAGES = 3


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(ASCII_WHITESPACE)))


def _site_hash(site: str) -> Column:
    return xxhash64(col(identifier(site))).alias("site")


@keeps_only_result
def find_boilerplate(
    pages: DataFrame,
    site: str,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return the sorted `boilerplate` line hashes for each hashed `site` that has any.

    Regardless of site size, a list is shorter than `1 / max_share` times the mean lines per page.
    """
    if max_share <= 0:
        raise ValueError("max_share must be positive")
    hashes = transform(split(null_to_empty("text"), "\n"), _line_hash)
    non_blank_hashes = array_except(hashes, array(_line_hash(lit(""))))
    lines = pages.select(_site_hash(site), explode(non_blank_hashes).alias("line"))
    line_counts = lines.groupBy("site", "line").agg(count("*").alias("n_pages"))
    candidates = materialize(line_counts.filter(col("n_pages") >= min_pages))
    totals = materialize(
        pages.groupBy(_site_hash(site)).agg(count("*").alias("site_pages"))
    )
    exceeds_max_share = col("n_pages") / col("site_pages") > max_share
    frequent = join_lookup(candidates, totals, "site").filter(exceeds_max_share)
    return frequent.groupBy("site").agg(
        sort_array(collect_list("line")).alias("boilerplate")
    )


def drop_boilerplate(
    pages: DataFrame,
    site: str,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove each site's boilerplate lines from `text`, preserving all rows and columns.

    `site` is the name of the host column. Lines are split on `\\n` and trimmed for comparison;
    blank lines are always kept. A line counts once per page and is kept if its frequency is exactly
    `max_share`. A page containing only boilerplate becomes empty.

    Null text stays null and counts as a page. Rows with a null site form one site. Duplicate rows
    count as separate pages, text is never truncated, and empty input produces empty output.
    """
    boilerplate = find_boilerplate(pages, site, max_share, min_pages)
    # The text hash lets the join spread a skewed site's pages across tasks.
    keyed = pages.select(
        _site_hash(site), F.hash("text").alias("lot"), struct("*").alias("row")
    )
    content_lines = F.filter(
        split("row.text", "\n"),
        lambda line: ~sorted_contains(col("boilerplate"), _line_hash(line)),
    )
    cleaned = col("row").withField("text", array_join(content_lines, "\n"))
    return (
        join_lookup(keyed, boilerplate, "site", "left")
        .select(cleaned.alias("row"))
        .select("row.*")
    )
