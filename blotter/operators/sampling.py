"""Exact-size random sampling without sorting or shuffling the table.

Each row's key is hashed to a random key (`_ticket`), so sampling k rows of a stratum means finding its k-th
smallest random key. The hashes are uniform, so among m rows that threshold lies in a known interval of about
9 * sqrt(m) + 100 keys at most, and only those are ranked. Membership is then one comparison per row,
regardless of stratum size.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from blotter.functions.lottery import seeded_hash
from blotter.operators.bounded import collect_bounded, create_local_df
from blotter.operators.quantiles import row_weight
from blotter.settings import SEED
from blotter.sources.storage import materialize

MAX_STRATA = 100_000
_LOWEST_TICKET = -(2**63)
_HIGHEST_TICKET = 2**63 - 1

# Maps the sizes of all strata to the sizes of the nested samples to draw from each.
QuotaFn = Callable[[list[int]], list[list[int]]]


def draw(
    df: DataFrame, strata: Sequence[str], random_key: Column, quota_fn: QuotaFn
) -> DataFrame:
    """Draw nested random samples from each stratum. `random_key` must be derived from a unique key.

    Adds `drawn`, the number of samples that contain the row, and `stratum_rows`, the size of its stratum.
    """
    keyed_df = _with_random_keys(df, strata, random_key)
    return _mark_sampled(keyed_df, *_plan_samples(keyed_df, quota_fn)).select(
        *df.columns, "drawn", "stratum_rows"
    )


def _sample_strata(
    df: DataFrame,
    strata: Sequence[str],
    random_key: Column,
    quota_fn: QuotaFn,
    tally: DataFrame | None,
) -> DataFrame:
    """Return the rows of one sample per stratum, with `stratum_rows`.

    One scan prefilters the rows by an upper bound on their stratum's threshold, and the sample is drawn from
    those candidates. Counting the strata takes another scan, unless `tally` provides pre-aggregated counts.
    """
    keyed_df = _with_random_keys(df, strata, random_key)
    sizes, sample_specs = _plan_samples(
        keyed_df if tally is None else _with_random_keys(tally, strata, F.lit(0)),
        quota_fn,
    )
    upper_bounds = [
        (stratum, _compute_rank_bounds(size, min(rank, size))[1])
        for stratum, size, rank in sample_specs
    ]
    bounds_df = create_local_df(
        df.sparkSession,
        upper_bounds,
        keyed_df.selectExpr("_stratum", "0L AS _end").schema,
    )
    candidates_df = materialize(
        keyed_df.join(F.broadcast(bounds_df), "_stratum").filter("_ticket <= _end")
    )
    return (
        _mark_sampled(candidates_df, sizes, sample_specs)
        .filter("drawn = 1")
        .select(*df.columns, "stratum_rows")
    )


def _with_random_keys(
    df: DataFrame, strata: Sequence[str], random_key: Column
) -> DataFrame:
    # Without strata, the join key is 0 for all rows. A literal would turn the hash joins into nested loop joins.
    stratum = (
        F.struct(*strata) if strata else F.struct((random_key % 1).alias("everything"))
    )
    return df.withColumns({"_stratum": stratum, "_ticket": random_key})


def _plan_samples(
    df: DataFrame, quota_fn: QuotaFn
) -> tuple[list[Row], list[tuple[Row, int, int]]]:
    """Return (stratum, size) for each stratum and (stratum, size, threshold rank) for each sample."""
    counts_df = df.groupBy("_stratum").agg(F.sum(row_weight(df)))
    sizes = collect_bounded(counts_df.orderBy("_stratum"), MAX_STRATA, "strata")
    stratum_quotas = zip(sizes, quota_fn([size for _, size in sizes]))
    return sizes, [
        (*size_row, rank) for size_row, ranks in stratum_quotas for rank in ranks
    ]


def _mark_sampled(
    df: DataFrame, sizes: list[Row], sample_specs: list[tuple[Row, int, int]]
) -> DataFrame:
    thresholds = defaultdict(list)
    fully_sampled = [
        (stratum, _HIGHEST_TICKET)
        for stratum, size, rank in sample_specs
        if rank >= size
    ]
    for stratum, threshold in fully_sampled + _find_rank_thresholds(
        df, [spec for spec in sample_specs if 0 < spec[2] < spec[1]]
    ):
        thresholds[stratum].append(threshold)
    schema = df.selectExpr(
        "_stratum", "0L AS stratum_rows", "array(0L) AS _last"
    ).schema
    thresholds_df = create_local_df(
        df.sparkSession,
        [(stratum, size, thresholds[stratum]) for stratum, size in sizes],
        schema,
    )
    max_samples = max(map(len, thresholds.values()), default=0)
    drawn_sql = (
        " + ".join(f"IF(_ticket <= get(_last, {i}), 1, 0)" for i in range(max_samples))
        or "0"
    )
    return df.join(F.broadcast(thresholds_df), "_stratum").withColumn(
        "drawn", F.expr(drawn_sql)
    )


def _compute_rank_bounds(size: int, rank: int) -> list[int]:
    """Bound the rank-th smallest of `size` random keys. By Bernstein's inequality, this fails once in 10**17."""
    margin = 9 * math.sqrt(rank * (size - rank) / size) + 50
    bounds = (
        _LOWEST_TICKET + int(2**64 * position / size)
        for position in (rank - margin, rank + margin)
    )
    return [min(max(bound, _LOWEST_TICKET), _HIGHEST_TICKET) for bound in bounds]


def _find_rank_thresholds(
    df: DataFrame, sample_specs: list[tuple[Row, int, int]]
) -> list[tuple[Row, int]]:
    """For each (stratum, size, rank), return the stratum and its random key at that rank."""
    if not sample_specs:
        return []
    schema = df.selectExpr(
        "_stratum", "0 AS draw_no", "0L AS rank", "0L AS low", "0L AS high"
    ).schema
    intervals = [
        (stratum, i, rank, *_compute_rank_bounds(size, rank))
        for i, (stratum, size, rank) in enumerate(sample_specs)
    ]
    # Random keys below an interval only need to be counted, so clamp them to its lower bound.
    counts_df = (
        df.join(
            F.broadcast(create_local_df(df.sparkSession, intervals, schema)), "_stratum"
        )
        .filter("_ticket <= high")
        .groupBy("draw_no", "rank", "low", F.greatest("_ticket", "low").alias("ticket"))
        .count()
    )
    ranked_df = counts_df.withColumn(
        "through", F.sum("count").over(Window.partitionBy("draw_no").orderBy("ticket"))
    )
    thresholds = dict(
        ranked_df.filter("through = rank").select("draw_no", "ticket").collect()
    )
    if len(thresholds) < len(sample_specs):
        raise ValueError(
            "Cannot draw an exact sample, because the key column has repeated values."
        )
    return [(stratum, thresholds[i]) for i, (stratum, _, _) in enumerate(sample_specs)]


def uniform_sample(
    df: DataFrame,
    key: str,
    size: int,
    salt: str,
    seed: int = SEED,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Uniformly sample exactly `size` rows, or all if there are fewer. Pre-aggregated counts in `tally` save a scan."""
    return _sample_strata(
        df,
        [],
        seeded_hash(key, salt, seed),
        lambda sizes: [[size] for _ in sizes],
        tally,
    ).select(*df.columns)


def downsample_stratified(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    target_rows: int,
    seed: int = SEED,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Downsample to about `target_rows` rows, preserving stratum proportions and keeping every stratum.

    Each stratum keeps its proportional share, rounded half to even, and at least one row. `stratum_rows` holds
    its original size. Passing `tally`, the counts of `df` by the strata or at a finer grain, saves a scan.
    """

    def compute_quotas(sizes: list[int]) -> list[list[int]]:
        fraction = Fraction(target_rows, max(sum(sizes), target_rows))
        return [[max(1, round(size * fraction))] for size in sizes]

    return _sample_strata(
        df, strata, seeded_hash(key, "cap", seed), compute_quotas, tally
    )
