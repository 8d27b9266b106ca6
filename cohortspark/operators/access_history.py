"""Reconstruct the history of role grants from the initial policies and a change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from cohortspark.operators.access import GRANT_KEY_COLUMNS
from cohortspark.operators.frames import union_all
from cohortspark.operators.ordering import running_total

RESTORED, REVOKED = "restored", "revoked"


def build_grant_periods(policies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per continuous period in which a grant was active, applying changes in ``change_id`` order.

    ``granted_by`` and ``granted_at`` identify the change that opened the period (null for grants from ``policies``).
    ``revoked_by`` and ``revoked_at`` identify the change that closed it (null while active). ``repeated_adds`` counts
    adds of an already active grant. Rows are deduplicated. Removals of non-members and other change kinds are ignored.

    Periods are numbered by a running count of prior removals, so a grant's history is never sorted in a single task.
    """
    events = changes.filter(col("change_kind").isin("add", "remove")).dropna(
        subset=["change_id"]
    )
    events = events.select(
        *GRANT_KEY_COLUMNS,
        "change_id",
        "changed_at",
        expr("int(change_kind = 'remove') AS _removes"),
    )
    history = union_all(
        [events, policies.select(*GRANT_KEY_COLUMNS, lit(0).alias("_removes"))]
    ).distinct()
    with_removal_count = running_total(
        history, GRANT_KEY_COLUMNS, ["change_id"], "_removes"
    )

    change = struct("change_id", "changed_at")
    is_removal = col("_removes") == 1
    periods = with_removal_count.groupBy(
        *GRANT_KEY_COLUMNS, col("running_total") - col("_removes")
    ).agg(
        F.min(when(~is_removal, change)).alias("_start"),
        F.min(when(is_removal, change)).alias("_end"),
        (count_if(~is_removal) - 1).alias("repeated_adds"),
    )
    return periods.dropna(subset=["_start"]).selectExpr(
        *GRANT_KEY_COLUMNS,
        "_start.change_id AS granted_by",
        "_start.changed_at AS granted_at",
        "_end.change_id AS revoked_by",
        "_end.changed_at AS revoked_at",
        "repeated_adds",
    )


def filter_active_periods(periods: DataFrame, change_id: int) -> DataFrame:
    """Return the periods active just after ``change_id``. The result can be passed as policies to any search or audit."""
    has_started = isnull("granted_by") | (col("granted_by") <= change_id)
    return periods.filter(
        has_started & (isnull("revoked_by") | (col("revoked_by") > change_id))
    )


def summarize_revisions(policies: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the ``granted``, ``revoked`` and ``unchanged`` counts for each ``revision`` that references grants."""
    transitions = expr(
        "stack(2, granted_by, true, revoked_by, false) AS (change_id, _begins)"
    )
    events = union_all(
        [journal, build_grant_periods(policies, journal).select(transitions).dropna()]
    )
    return events.groupBy(col("change_id").alias("revision")).agg(
        F.max("changed_at").alias("changed_at"),
        F.max("cause").alias("cause"),
        count_if("_begins").alias("granted"),
        count_if(~col("_begins")).alias("revoked"),
        (count("cause") - count("_begins")).alias("unchanged"),
    )


def plan_undo(policies: DataFrame, journal: DataFrame, revision: int) -> DataFrame:
    """Compute the ``outcome`` of undoing a journal revision for each grant it references, in a single aggregation.

    Grants it added are ``revoked``, grants it removed are ``restored``, and no-op changes are ``unchanged``.
    A changed grant that a later revision references is ``superseded`` instead, so newer changes are never reverted.
    """
    initial_grants = policies.selectExpr(
        *GRANT_KEY_COLUMNS, "0L AS change_id", "'add' AS change_kind"
    )
    change_id = col("change_id")
    is_add = col("change_kind") == "add"
    states = (
        union_all([initial_grants, journal])
        .groupBy(*GRANT_KEY_COLUMNS)
        .agg(
            coalesce(
                max_by(is_add, when(change_id < revision, change_id)), lit(False)
            ).alias("_before"),
            bool_or(when((change_id == revision) & (change_id > 0), is_add)).alias(
                "_after"
            ),
            F.min(when(change_id > revision, change_id)).alias("next_revision"),
        )
    )
    outcome = (
        when(col("_before") == col("_after"), "unchanged")
        .when(isnotnull("next_revision"), "superseded")
        .when(col("_before"), RESTORED)
        .otherwise(REVOKED)
    )
    return states.dropna(subset=["_after"]).select(
        *GRANT_KEY_COLUMNS, outcome.alias("outcome"), "next_revision"
    )
