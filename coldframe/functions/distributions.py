"""Distance metrics for distributions summarized as short arrays of bin counts or quantiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def array_sum(counts: Column) -> Column:
    """Sum an array of counts."""
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)


def population_stability_index(baseline: Column, current: Column) -> Column:
    """Compute the population stability index (PSI) of two histograms with the same bins.

    Add-one smoothing keeps the index finite when a bin is empty.
    """

    def normalize(counts: Column) -> Column:
        return transform(counts, lambda n: (n + 1) / (array_sum(counts) + size(counts)))

    terms = zip_with(
        normalize(baseline), normalize(current), lambda p, q: (p - q) * log(p / q)
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def ks_distance(baseline: Column, current: Column) -> Column:
    """Compute the Kolmogorov-Smirnov distance of equal-length arrays of evenly spaced quantiles."""

    def to_cdf_steps(quantiles: Column, sign: int) -> Column:
        delta = lit(sign).alias("by")
        return transform(quantiles, lambda value: struct(value.alias("at"), delta))

    def make_state(value: Column, gap: Column, max_gap: Column) -> Column:
        return struct(value.alias("at"), gap.alias("gap"), max_gap.alias("widest"))

    def update_state(acc: Column, step: Column) -> Column:
        # Handle ties by measuring the CDF gap only after all steps at the same value are applied.
        cdf_gap = when(step["at"] != acc["at"], F.abs(acc["gap"]))
        return make_state(
            step["at"], acc["gap"] + step["by"], greatest(acc["widest"], cdf_gap)
        )

    sorted_steps = sort_array(
        concat(to_cdf_steps(baseline, 1), to_cdf_steps(current, -1))
    )
    initial_state = make_state(lit(None).cast("double"), lit(0), lit(0))
    return aggregate(sorted_steps, initial_state, update_state)["widest"] / size(
        current
    )
