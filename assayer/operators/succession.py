"""Sequential rules where each decision depends on the last accepted row, such as champion selection and rate limiting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from assayer.functions.temporal import timestamp_ntz_literal
from assayer.operators.ordering import running_max, running_totals
from assayer.sources.scratch import materialize, release

SEGMENT_ROWS = 100_000

_CHUNK_ROWS = 256


def successors(
    candidates: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    should_replace: Callable[[Column, Column], Column],
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Scan each group in order and return the accepted candidates.

    The first candidate is always accepted. Each later one is accepted if ``should_replace(candidate, incumbent)``
    is true, where the incumbent is the last accepted candidate.

    Groups are sorted once and split into segments of ``segment_rows``, the maximum a task holds in memory. Each pass
    scans one segment per group and carries only the incumbents forward. If a pass accepts nothing, a parallel search
    finds the next segment in which an incumbent can be replaced.
    """
    fields = [
        *order_cols,
        *[
            column
            for column in candidates.columns
            if column not in (*group_cols, *order_cols)
        ],
    ]
    segment_id = expr(f"(place_through - 1) DIV {segment_rows}").alias("stretch")
    numbered = running_totals(candidates, group_cols, order_cols, place=lit(1))
    segmented = materialize(
        numbered.select(*group_cols, segment_id, struct(*fields).alias("entry"))
    )
    last_segment = segmented.agg(F.max("stretch")).first()[0] or 0
    segment = 0
    accepted_dfs = []
    incumbents = segmented.limit(0).select(*group_cols, col("entry").alias("holder"))
    while segment is not None and segment <= last_segment:
        entries = sort_array(collect_list("entry")).alias("entries")
        batch = (
            segmented.filter(col("stretch") == segment)
            .groupBy(*group_cols)
            .agg(entries)
            .join(incumbents, list(group_cols), "left")
        )
        scanned = materialize(
            batch.select(
                *group_cols,
                "holder",
                _collect_accepted(col("entries"), should_replace).alias("accepted"),
            )
        )
        incumbents = scanned.select(
            *group_cols, _last_accepted(col("accepted"), col("holder")).alias("holder")
        )
        accepted_dfs.append(scanned.select(*group_cols, inline("accepted")))
        segment += 1
        if segment <= last_segment and accepted_dfs[-1].isEmpty():
            remaining = segmented.filter(col("stretch") >= segment).join(
                incumbents, list(group_cols)
            )
            segment = (
                remaining.filter(should_replace(col("entry"), col("holder")))
                .agg(F.min("stretch"))
                .first()[0]
            )
    return reduce(DataFrame.unionByName, accepted_dfs)


def _last_accepted(accepted: Column, incumbent: Column) -> Column:
    return coalesce(try_element_at(accepted, lit(-1)), incumbent)


def _collect_accepted(
    entries: Column, should_replace: Callable[[Column, Column], Column]
) -> Column:
    """Collect the accepted entries in chunks, because every append copies the whole array."""
    empty_array = F.slice(entries, 1, 0)

    def add_chunk(acc: Column, start: Column) -> Column:
        def add_entry(chunk_acc: Column, entry: Column) -> Column:
            incumbent = _last_accepted(chunk_acc, _last_accepted(acc, col("holder")))
            return when(
                incumbent.isNull() | should_replace(entry, incumbent),
                concat(chunk_acc, array(entry)),
            ).otherwise(chunk_acc)

        return concat(
            acc, aggregate(F.slice(entries, start, _CHUNK_ROWS), empty_array, add_entry)
        )

    return aggregate(
        sequence(lit(1), size(entries), lit(_CHUNK_ROWS)), empty_array, add_chunk
    )


def apply_rate_limit(
    df: DataFrame, group_cols: Sequence[str], time_col: str, min_interval: Column
) -> DataFrame:
    """Accept each group's first timestamp, then every one at least ``min_interval`` after the last accepted.

    ``min_interval`` must be positive. A single as-of join links each timestamp to the next one allowed after it.
    The links are followed by pointer doubling, so n accepted timestamps take log n passes, and no pass scans a
    group sequentially.
    """
    key_cols = [*group_cols, time_col]
    timestamps = materialize(df.select(*group_cols, time_col).distinct())
    events = timestamps.select(
        *key_cols,
        posexplode(array(col(time_col) + min_interval, time_col)).alias("is_own", "at"),
    )
    # Events are sorted in descending order, so the nearest timestamp has the greatest negated time.
    candidate = when(
        col("is_own") == 1,
        struct(timestamp_ntz_literal("1970-01-01") - col(time_col), time_col),
    )
    linked = running_max(
        events, group_cols, [desc("at"), desc("is_own")], candidate, "next"
    ).filter("is_own = 0")
    links = materialize(
        linked.select(*key_cols, col("next")[time_col].alias("next")).dropna(
            subset="next"
        )
    )
    accepted_dfs = [
        materialize(
            timestamps.groupBy(*group_cols).agg(F.min(time_col).alias(time_col))
        )
    ]
    while True:
        accepted = reduce(DataFrame.unionByName, accepted_dfs)
        accepted_dfs.append(
            materialize(
                accepted.join(links, key_cols).select(
                    *group_cols, col("next").alias(time_col)
                )
            )
        )
        if accepted_dfs[-1].isEmpty():
            return accepted
        previous_links = links
        next_hops = links.toDF(*group_cols, "next", "further")
        links = materialize(
            links.join(next_hops, [*group_cols, "next"]).select(
                *key_cols, col("further").alias("next")
            )
        )
        release(previous_links)


def with_last_marked(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    flag_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with ``value_col`` from the group's nearest preceding row where ``flag_col`` is true."""
    flagged_value = when(
        col(flag_col), struct(*order_cols, col(value_col).alias("_value"))
    )
    return running_max(
        df, group_cols, order_cols, flagged_value, output_col
    ).withColumn(output_col, col(output_col)["_value"])


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    id_col: str,
    group_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Return each left row's ``id_col`` with ``value_col`` from its group's latest right row at or before it.

    Both inputs must have a timestamp column named ``at``. Ties on timestamp resolve to the highest value.
    """
    right_values = (
        right_df.dropna(subset="at")
        .groupBy(*group_cols, "at")
        .agg(F.max(value_col).alias("_fact"))
    )
    combined = left_df.select(id_col, *group_cols, "at").unionByName(
        right_values, allowMissingColumns=True
    )
    filled = with_last_marked(
        combined.withColumn("_known", isnull(id_col)),
        group_cols,
        ["at", id_col],
        "_known",
        "_fact",
        value_col,
    )
    return filled.filter(~col("_known")).select(id_col, value_col)
