import random

import numpy as np
import pytest

from edgewright.llm import sketches
from tests.support import to_multiset, table


def test_quantiles_are_within_error_bound_and_merge_is_lossless(spark):
    rng = random.Random(0)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)]
    rows = [(0, index % 7, value) for index, value in enumerate(values)]
    df = table(spark, "corpus int, part int, x double", rows)
    corpus_sketch = sketches.build_sketches(df, ["corpus"], "x")
    merged_sketch = sketches.merge(
        sketches.build_sketches(df, ["corpus", "part"], "x"), ["corpus"]
    )
    assert to_multiset(merged_sketch) == to_multiset(corpus_sketch)
    _, count, *estimates = sketches.estimate_quantiles(
        merged_sketch, ["corpus"], a=0.1, b=0.5, c=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert count == len(values)
    assert estimates == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)
