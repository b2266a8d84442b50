"""Column expressions for significance tests."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

_LARGEST_EXACT_FACTORIAL = 20


def _log_factorial(n: str) -> str:
    """Return SQL for ln(n!): exact for small n, otherwise Stirling's series to double precision."""
    series = f"1 / (12D * {n}) - 1 / (360 * pow({n}, 3)) + 1 / (1260 * pow({n}, 5))"
    stirling = f"({n} + 0.5D) * ln({n}) - {n} + {math.log(2 * math.pi) / 2}D + {series}"
    return f"IF({n} <= {_LARGEST_EXACT_FACTORIAL}, ln(factorial({n})), {stirling})"


def hypergeometric_tail(
    hits: str, draws: str, successes: str, population: int
) -> Column:
    """Return the upper-tail probability P(X >= `hits`) when sampling without replacement.

    `hits`, `draws` and `successes` name the columns holding the observed successes, the sample size
    and the successes in the population. The counts must be mutually consistent. Each term is
    derived from the previous one in log space, which avoids overflow and keeps tiny sums precise.
    """
    failures_minus_draws = f"{population}L - {successes} - {draws}"

    def sum_log_factorials(*counts: str) -> str:
        return f"aggregate(array({', '.join(counts)}), 0D, (t, n) -> t + {_log_factorial('n')})"

    log_numerator = sum_log_factorials(
        successes, draws, f"{population}L - {successes}", f"{population}L - {draws}"
    )
    cells = (
        hits,
        f"{successes} - {hits}",
        f"{draws} - {hits}",
        f"{failures_minus_draws} + {hits}",
    )
    log_denominator = sum_log_factorials(f"{population}L", *cells)
    term_ratio = f"({successes} - k) / (k + 1) * ({draws} - k) / ({failures_minus_draws} + k + 1)"
    return expr(f"""aggregate(
            sequence({hits}, least({draws}, {successes})),
            struct({log_numerator} - {log_denominator} AS log_term, 0D AS total),
            (sum, k) -> struct(
                sum.log_term + ln({term_ratio}) AS log_term, sum.total + exp(sum.log_term) AS total
            ),
            sum -> least(sum.total, 1)
        )""")
