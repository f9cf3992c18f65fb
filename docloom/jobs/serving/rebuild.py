"""Atomic rebuilds of the serving documents. Readers never see an invalid or partially written version."""

from collections.abc import Mapping
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from docloom.domain.orders import (
    ORDER_LINE_TESTS,
    ORDER_LINES,
    build_range_violation_conditions,
)
from docloom.domain.tables import load_tables
from docloom.operators.frames import constant_rows
from docloom.plans.metadata import mapping, write_metadata
from docloom.plans.projection import content_hash
from docloom.sources.ledger import new_run_id
from docloom.sources.scratch import materialize
from docloom.sources.store import Store

REPORT_SCHEMA = """
    index_version int, source_lines bigint, attempted bigint, rejected bigint, loaded bigint, read_back bigint,
    passed boolean, alias_version int"""


@dataclass(frozen=True)
class LoadReport:
    """Rebuild results. ``alias_version`` is this version if validation passed, else the previously served one."""

    index_version: int
    source_lines: int
    attempted: int
    rejected: int
    loaded: int
    read_back: int
    passed: bool
    alias_version: int | None


def rebuild_index(
    store: Store,
    tables: Mapping[str, DataFrame],
    reject_bad: bool = True,
    earlier: LoadReport | None = None,
) -> LoadReport:
    """Write a new index version, read it back for validation, and commit it only if it passes.

    The store's latest commit acts as the read alias; ``Store.restore`` rolls it back.

    ``earlier`` must be the report of a rebuild from the same ``tables``. If the alias points to that version, it is
    known to contain exactly the in-range documents, so those are reused and only the out-of-range ones are rebuilt.
    """
    reported_versions = [
        int(name.removesuffix(".json"))
        for name in store.root.names("load-reports/*.json")
    ]
    index_version = (
        max([*reported_versions, store.current().properties.get("index_version", 0)])
        + 1
    )
    draft = store.begin(index_version=index_version, spec_hash=ORDER_LINES.spec_hash)
    write_metadata(draft, ORDER_LINES, tables, ORDER_LINE_TESTS)

    served_version = draft.base.properties.get("index_version")
    if earlier and earlier.index_version == served_version:
        documents = draft.base.read("documents").unionByName(
            _build_invalid_documents(tables)
        )
        source_lines = earlier.source_lines
    else:
        documents = ORDER_LINES.documents(tables)
        source_lines = tables[ORDER_LINES.root].count()

    violations = build_range_violation_conditions("documents")
    is_invalid = f"({' OR '.join(violations.values())})"
    reject_conditions = {
        reason: f"{reject_bad} AND {condition}"
        for reason, condition in {**violations, "rejected": is_invalid}.items()
    }
    observation = Observation()
    observed = documents.alias("documents").observe(
        observation,
        expr("count(1) AS attempted"),
        *(
            expr(f"count_if({sql}) AS {name}")
            for name, sql in reject_conditions.items()
        ),
    )
    written = draft.write(
        "documents", observed.filter(f"NOT ({reject_conditions['rejected']})")
    ).alias("documents")
    attempted = observation.get["attempted"]
    rejected = observation.get["rejected"]

    read_back, invalid_count, positive_sales_count = written.selectExpr(
        "count(1)", f"count_if({is_invalid})", "count_if(line_sales > 0)"
    ).first()
    passed = (
        read_back == attempted - rejected
        and invalid_count == 0
        and positive_sales_count > 0
    )
    report = LoadReport(
        index_version=index_version,
        source_lines=source_lines,
        attempted=attempted,
        rejected=rejected,
        loaded=attempted - rejected,
        read_back=read_back,
        passed=passed,
        alias_version=index_version if passed else served_version,
    )
    if passed:
        draft.commit()
    details = {
        "run_id": new_run_id(),
        "folder": draft.folder,
        "mapping_hash": content_hash(mapping(ORDER_LINES)),
        "rejects_by_reason": {reason: observation.get[reason] for reason in violations},
    }
    store.root.write_json(
        f"load-reports/{index_version:06d}.json", asdict(report) | details
    )
    return report


def index_rebuild(
    spark: SparkSession, source: str, output: str | None = None, reject_bad: bool = True
) -> DataFrame:
    """Rebuild the serving documents as a new version, and switch the read alias only if validation passes."""
    report = rebuild_index(Store(spark, output), load_tables(spark, source), reject_bad)
    return constant_rows(spark, [astuple(report)], REPORT_SCHEMA)


def index_rebuild_cutover(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Test the cutover by rebuilding twice: first excluding out-of-range documents, then including them.

    If any exist, the second version must fail validation and leave the alias pointing to the first.
    """
    store = Store(spark, output)
    tables = load_tables(spark, source)
    strict_report = rebuild_index(store, tables, reject_bad=True)
    lenient_report = rebuild_index(
        store, tables, reject_bad=False, earlier=strict_report
    )
    return constant_rows(
        spark, map(astuple, (strict_report, lenient_report)), REPORT_SCHEMA
    )


def _build_invalid_documents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build documents for out-of-range lines. Only the orders containing these lines are joined to customers."""
    is_invalid = " OR ".join(build_range_violation_conditions("lines").values())
    invalid_lines = materialize(
        tables["order_details"].alias("lines").filter(is_invalid)
    )
    orders = tables["order_headers"].join(
        invalid_lines.select("order_id").distinct(), "order_id", "left_semi"
    )
    return ORDER_LINES.documents(
        {**tables, "order_details": invalid_lines, "order_headers": orders}
    )
