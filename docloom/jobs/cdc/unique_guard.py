"""Enforce a secondary unique key on a stream, since a document store can't enforce one natively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from docloom.domain.tables import load_stream
from docloom.operators.joins import join_summary
from docloom.session import run_concurrently
from docloom.sources.bucketed import BucketedTable
from docloom.sources.store import Draft, Store, Version
from docloom.streaming.history import filter_new_rows
from docloom.streaming.runner import run_stream

_CLAIM_COLUMNS = ("feed_no", "product_id", "barcode")
_FIRST_CLAIMS_TABLE = BucketedTable("first_claims", ("barcode",))


def stream_unique_guard(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Assign each barcode to the first product to claim it in feed order, and quarantine other products' claims.

    Backlog files may arrive out of order. If one contains an earlier claim, all claims are reclassified once
    the stream has caught up.
    """
    feed = load_stream(spark, source, "product_feed")
    store = Store(spark, output)
    run_stream(
        feed.filter("product_id IS NOT NULL AND barcode <> ''").select(*_CLAIM_COLUMNS),
        store,
        _process_claims,
        every,
        _reclassify_claims,
    )
    return _read_classified_claims(store.current())


def _process_claims(claims: DataFrame, draft: Draft) -> None:
    candidates = claims.withColumn("is_stored", lit(False))
    if _FIRST_CLAIMS_TABLE.exists(draft):
        stored_claims = _FIRST_CLAIMS_TABLE.rows(
            draft, claims.select("barcode")
        ).select(*_CLAIM_COLUMNS)
        candidates = candidates.unionByName(
            stored_claims.withColumn("is_stored", lit(True))
        )
    owners = candidates.groupBy("barcode").agg(
        expr("min(feed_no) AS feed_no"),
        expr("min_by(product_id, feed_no) AS product_id"),
        expr("min(feed_no) FILTER (WHERE is_stored) AS stored_no"),
    )
    owners = draft.write("batch_owners", owners)
    if (
        _FIRST_CLAIMS_TABLE.exists(draft)
        and not owners.filter("feed_no < stored_no").isEmpty()
    ):
        draft.properties["needs_revision"] = True

    claims_by_table = _classify_claims(claims.distinct(), owners)
    new_rows_by_table = {
        table: filter_new_rows(draft, table, df, "feed_no")
        for table, df in claims_by_table.items()
    }
    first_claims = owners.filter("NOT feed_no <=> stored_no").selectExpr(
        *_CLAIM_COLUMNS, "FALSE AS deleted"
    )
    run_concurrently(
        draft.root.spark,
        lambda: draft.append_all(new_rows_by_table),
        lambda: _FIRST_CLAIMS_TABLE.add(draft, first_claims),
    )


def _reclassify_claims(draft: Draft) -> None:
    if draft.properties.pop("needs_revision", False):
        owners = _FIRST_CLAIMS_TABLE.rows(draft)
        draft.write_all(
            _classify_claims(
                _read_classified_claims(draft).select(*_CLAIM_COLUMNS).distinct(),
                owners,
            )
        )


def _classify_claims(claims: DataFrame, owners: DataFrame) -> dict[str, DataFrame]:
    claims_with_owner = join_summary(
        claims, owners.selectExpr("barcode", "product_id AS owner_id"), ["barcode"]
    )
    classified = claims_with_owner.selectExpr("*", "product_id = owner_id AS accepted")
    return {
        "accepted": classified.filter("accepted"),
        "quarantine": classified.filter("NOT accepted"),
    }


def _read_classified_claims(version: Version) -> DataFrame:
    return version.read("accepted").unionByName(version.read("quarantine"))
