"""Detect schema drift in league API payloads before measures that default to zero reach the models.

Field counts are stored by fetch date. A daily run parses only the most recent days, and alerts are computed from
the counts, which have one row per field and day regardless of the number of responses.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.dates import timestamp_literal, to_utc_date
from matchframe.sources.payload_fields import PARSE_OUTCOMES, flatten_payload_values
from matchframe.sources.workspace import Workspace

TOLERANCE = 0.2
MIN_VALUES = 30
_FIELD_KEY = ["endpoint", "path", "expected"]


def audit_feed(
    workspace: Workspace,
    responses: DataFrame,
    since: date | None = None,
    tolerance: float = TOLERANCE,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Store :func:`count_field_values` for ``responses``, then write and return the :func:`with_alerts` report.

    If ``since`` is set, only that date and later ones are recomputed; earlier counts are unchanged. Choose a date
    before the fetch time of any potentially late-arriving response. Safe to rerun.
    """
    if not 0 < tolerance <= 1 or min_values < 1:
        raise ValueError(
            "the tolerance must be above 0 and at most 1, and a share needs at least one value"
        )
    counts_table = workspace.table("landed/field_counts")
    if since is None or not counts_table.exists():
        counts_table.write(count_field_values(responses))
    else:
        recent_responses = responses.filter(
            F.col("fetched_at") >= timestamp_literal(datetime.combine(since, time.min))
        )
        counts_table.write_partitions(count_field_values(recent_responses))
    return workspace.save(
        "reports/feed_audit", with_alerts(counts_table.read(), tolerance, min_values)
    )


def count_field_values(responses: DataFrame) -> DataFrame:
    """Count the :func:`flatten_payload_values` rows per field and UTC fetch date, in total and by parse outcome.

    ``example_response_id`` is the lowest response ID in which the field is missing, unparseable or undeclared.
    """
    outcome = F.col("outcome")
    is_anomalous = outcome.isNull() | outcome.isin("missing", "unreadable")
    values = flatten_payload_values(responses).withColumn(
        "fetched_on", to_utc_date(F.col("fetched_at"))
    )
    return values.groupBy(*_FIELD_KEY, "fetched_on").agg(
        F.count("*").alias("n_values"),
        *[F.count_if(outcome == name).alias(f"n_{name}") for name in PARSE_OUTCOMES],
        F.min(F.when(is_anomalous, F.col("response_id"))).alias("example_response_id"),
    )


def with_alerts(
    counts: DataFrame, tolerance: float = TOLERANCE, min_values: int = MIN_VALUES
) -> DataFrame:
    """Add each declared field's daily and historical rate of missing or unparseable values, and an ``alert`` column.

    * ``degraded``: ``lost_share`` exceeds ``lost_share_before`` (all prior days) by at least ``tolerance``, and both
      are based on at least ``min_values`` values. A field that has always been optional therefore raises no alert.
    * ``new_field``: an undeclared key appears for the first time, after its endpoint's first day.

    A renamed field triggers both alerts on the same day.
    """
    counts = counts.withColumn("fetched_on", F.col("fetched_on").cast("date"))
    first_fetch_dates = counts.groupBy("endpoint").agg(
        F.min("fetched_on").alias("first_day")
    )
    prior_window = (
        Window.partitionBy(_FIELD_KEY)
        .orderBy("fetched_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    invalid_count = F.when(
        F.isnotnull("expected"), F.col("n_missing") + F.col("n_unreadable")
    )
    prior_count = F.sum("n_values").over(prior_window)
    invalid_rate = invalid_count / F.col("n_values")
    baseline_rate = F.sum(invalid_count).over(prior_window) / prior_count
    has_min_values = (F.col("n_values") >= min_values) & (prior_count >= min_values)
    is_new_field = (
        F.isnull("expected")
        & prior_count.isNull()
        & (F.col("fetched_on") > F.col("first_day"))
    )
    return counts.join(first_fetch_dates, "endpoint").select(
        *_FIELD_KEY,
        "fetched_on",
        "n_values",
        *[f"n_{name}" for name in PARSE_OUTCOMES],
        "example_response_id",
        invalid_rate.alias("lost_share"),
        baseline_rate.alias("lost_share_before"),
        F.when(has_min_values & (invalid_rate - baseline_rate >= tolerance), "degraded")
        .when(is_new_field, "new_field")
        .alias("alert"),
    )
