"""Write an updated table and record its changed row counts."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from docloom.operators.changes import OUTCOME
from docloom.sources.store import Draft

_COUNTED_OUTCOMES = ("inserted", "updated", "replaced")


def write_changed_table(
    draft: Draft, table: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Publish ``after`` with the columns of ``before`` and return the stored rows, including any audit columns.

    The inserted, updated, replaced and deleted row counts are recorded in the ``changed_rows`` commit property.
    """
    observation = Observation()
    count_exprs = (
        expr(f"count_if({OUTCOME} = '{outcome}') AS {outcome}")
        for outcome in _COUNTED_OUTCOMES
    )
    observed = after.observe(observation, expr("count(1) AS total"), *count_exprs)
    stored = draft.write(
        table,
        observed,
        audit_columns=[name for name in after.columns if name not in before.columns],
    )

    changed_rows = {outcome: observation.get[outcome] for outcome in _COUNTED_OUTCOMES}
    changed_rows["deleted"] = (
        before.count() + changed_rows["inserted"] - observation.get["total"]
    )
    draft.properties["changed_rows"] = changed_rows
    return stored
