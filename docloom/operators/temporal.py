"""Version history tables (SCD Type 2) and point-in-time (as-of) joins.

A history table has one row per version, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means
unbounded. Each key's validity intervals are contiguous and ordered by ``version_no``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from docloom.functions.literals import sql_name
from docloom.operators.frames import latest_per_key
from docloom.operators.joins import join_summary
from docloom.operators.running import running
from docloom.sources.scratch import materialize

VERSIONS_PER_PAGE = 32


def build_version_history(
    initial: DataFrame, changes: DataFrame, key: Sequence[str], time: str, version: str
) -> DataFrame:
    """Build a history table from the ``initial`` rows, which have no start bound, and the ``changes`` that took effect.

    At any timestamp, the effective change is the one with the highest ``version`` (a SQL expression) among those with
    a ``time`` at or before it. Changes already superseded at their own time are dropped. A key may have any number
    of changes.
    """
    deduplicated_df = materialize(
        latest_per_key(changes, [*key, time], version).withColumnRenamed(
            time, "valid_from"
        )
    )
    prior_max_exprs = {"_before": f"struct({version} AS version, valid_from)"}
    numbered_df = running(
        deduplicated_df,
        ["valid_from"],
        key,
        sums={"version_no": "1"},
        maxima=prior_max_exprs,
    )
    effective_df = materialize(
        numbered_df.filter(f"_before IS NULL OR {version} >= _before.version")
    )

    updates_df = effective_df.withColumn("version_no", col("version_no") + 1).drop(
        "_before"
    )
    versions_df = updates_df.unionByName(
        initial.drop(time).withColumn("version_no", lit(0)), allowMissingColumns=True
    )
    end_times_df = effective_df.selectExpr(
        *key, "_before.valid_from AS valid_from", "valid_from AS valid_to"
    )
    return join_summary(
        versions_df, end_times_df, [*key, "valid_from"], "left", nulls_match=True
    )


def join_as_of(
    rows: DataFrame, history: DataFrame, key: Sequence[str], moment: str, **values: str
) -> DataFrame:
    """Add ``values`` (SQL expressions by column name) from the version valid at each row's ``moment``, or null if none.

    A null ``moment`` precedes all changes. ``history`` should be materialized and may have versions filtered out.

    To avoid comparing a row with every version of its key, versions are grouped into a multi-level page index, and
    each row probes one page per level. Only frequently changing keys have more than one page, so the upper levels
    are small, and Spark can split a skewed key's rows as in any left join.
    """

    def join_page_entries(
        probe_df: DataFrame, entries_df: DataFrame, *output_exprs: str
    ) -> DataFrame:
        prefixed_columns = [
            f"{sql_name(name)} AS {sql_name(f'_of_{name}')}"
            for name in (*key, "valid_from", "valid_to")
        ]
        lookup_df = entries_df.selectExpr(
            *prefixed_columns,
            f"version_no DIV {VERSIONS_PER_PAGE} AS _of_page",
            *output_exprs,
        )
        conditions = [
            f"{sql_name(name)} = {sql_name(f'_of_{name}')}" for name in key
        ] + [
            "_page = _of_page",
            f"(_of_valid_from IS NULL OR _of_valid_from <= {sql_name(moment)})",
            f"(_of_valid_to <= {sql_name(moment)}) IS NOT TRUE",
        ]
        return probe_df.join(lookup_df, expr(" AND ".join(conditions)), "left").drop(
            *lookup_df.columns[: len(prefixed_columns) + 1]
        )

    (max_version_no,) = history.selectExpr("coalesce(max(version_no), 0)").first()
    page_sizes = [
        page_size
        for level in range(1, max_version_no.bit_length())
        if (page_size := VERSIONS_PER_PAGE**level) <= max_version_no
    ]
    paged_df = rows.withColumn("_page", lit(0).cast("long"))
    for page_size in reversed(page_sizes):
        # A key's first page needs no index entry because unmatched rows default to it.
        pages_df = history.filter(f"version_no >= {page_size}").withColumn(
            "version_no", expr(f"version_no DIV {page_size}")
        )
        interval_aggs = expr("min(valid_from) AS valid_from"), expr(
            "max_by(valid_to, valid_from) AS valid_to"
        )
        joined_df = join_page_entries(
            paged_df,
            pages_df.groupBy(*key, "version_no").agg(*interval_aggs),
            "version_no AS _next_page",
        )
        paged_df = joined_df.withColumn("_page", expr("coalesce(_next_page, 0)")).drop(
            "_next_page"
        )
    return join_page_entries(
        paged_df,
        history,
        *(f"{sql} AS {sql_name(name)}" for name, sql in values.items()),
    ).drop("_page")
