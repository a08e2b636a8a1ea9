"""Streaming jobs that train or evaluate models on listing updates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import filesystem
from shelfscope.operators.curves import extract_knots, predict_curve
from shelfscope.operators.evaluation import rmse
from shelfscope.operators.groups import join_group_values, union_all
from shelfscope.operators.isotonic import fit_isotonic
from shelfscope.operators.kmeans import fit_kmeans
from shelfscope.operators.online_kmeans import update_centers, begin_period
from shelfscope.operators.prepare import filter_usable_rows
from shelfscope.operators.ridge import (
    MOMENTS_TYPE,
    fit_line,
    moments,
    pool_moments,
    predict_line,
    with_line_coefficients,
)
from shelfscope.operators.versions import latest_per_key
from shelfscope.plans.clustering import center_columns
from shelfscope.plans.inputs import (
    POINT_COLUMNS,
    RATING,
    REVIEWS,
    is_removed,
    read_listings,
)
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.sinks import BatchTable, replace_table
from shelfscope.streaming.copies import (
    LAST_BATCH,
    merge_batch_totals,
    process_deduplicated_updates,
)
from shelfscope.streaming.listings import stream_updates
from shelfscope.workspace import Workspace, materialize

__all__ = ["stream_ridge", "stream_model_error", "stream_online_kmeans"]

HALF_LIFE_DAYS = 30

_LINE_SCHEMA = f"category string, n bigint, slope double, intercept double, moments {MOMENTS_TYPE}, {LAST_BATCH} bigint"
_SCORED_SCHEMA = "update_id bigint, week date, rating_num double, reviews_num double, ridge double, isotonic double"
_CENTER_SCHEMA = (
    "step bigint, period date, cluster int, center array<double>, weight double, as_of date, absorbed bigint, "
    "anchor array<double>"
)


def _usable_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_rows(
        stream_updates(spark, data_dir).filter(~is_removed()), POINT_COLUMNS
    )


def stream_ridge(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Incrementally fit a ridge rating model per category on all usable updates, using running moments as state."""
    workspace = Workspace.at(spark, base_dir)
    model_table = KeyedTable(
        spark, workspace.model("category_lines"), _LINE_SCHEMA, ["category"], parts=1
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        batch_moments = updates.groupBy("category").agg(moments(REVIEWS, RATING))
        merge_batch_totals(
            model_table,
            batch_moments,
            batch_id,
            lambda partials: with_line_coefficients(
                pool_moments(partials, ["category"])
            ),
        )

    process_deduplicated_updates(
        _usable_updates(spark, data_dir),
        ["category", *POINT_COLUMNS],
        workspace,
        "category_lines",
        process_batch,
    )
    return model_table.read().drop("moments", LAST_BATCH)


def stream_model_error(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Score incoming updates with the catalogue's ridge and isotonic models, and return the weekly RMSE of each.

    The models are fitted and saved on the first run only, so every week is evaluated against the same models.
    """
    workspace = Workspace.at(spark, base_dir)

    def load_or_fit_model(
        name: str, fit: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        model_path = workspace.model(name)
        if filesystem.is_write_complete(spark, model_path):
            return spark.read.parquet(model_path)
        return replace_table(fit(read_listings(spark, data_dir)), model_path)

    ridge_model = load_or_fit_model(
        "monitored_line", lambda listings: fit_line(listings, REVIEWS, RATING)
    )
    knots = load_or_fit_model(
        "monitored_curve",
        lambda listings: extract_knots(fit_isotonic(listings, REVIEWS, RATING)),
    )
    scored_table = BatchTable(spark, workspace.output("scored_updates"), _SCORED_SCHEMA)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        predictions = predict_line(materialize(updates), ridge_model, REVIEWS, "ridge")
        scored_table.append(
            predict_curve(predictions, knots, REVIEWS, "isotonic"), batch_id
        )

    dated_updates = _usable_updates(spark, data_dir).filter(
        F.col("crawled_at").isNotNull()
    )
    updates_with_week = dated_updates.withColumn(
        "week", F.trunc(F.col("crawled_at").cast("date"), "week")
    )
    process_deduplicated_updates(
        updates_with_week,
        ["week", *POINT_COLUMNS],
        workspace,
        "scored_updates",
        process_batch,
    )
    rmse_columns = [
        rmse(RATING, model).alias(f"{model}_rmse") for model in ("ridge", "isotonic")
    ]
    return (
        scored_table.read()
        .dropna(subset="ridge")
        .groupBy("week")
        .agg(F.count("*").alias("n"), *rmse_columns)
    )


def stream_online_kmeans(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Update the catalogue's three cluster centres with online k-means. Listing weights have a 30-day half-life.

    Returns the history of the centres: ``step`` 0 is the initial fit on the catalogue, and each arrival month adds
    a step. Updates are assigned using the centres from the start of the step, so the result is independent of
    micro-batch boundaries. Late updates from an earlier month are applied to the current step. ``weight`` is the
    centre's decayed weight on the ``as_of`` date; ``updates`` is the cumulative count of updates assigned to it.
    """
    workspace = Workspace.at(spark, base_dir)
    state_table = BatchTable(spark, workspace.model("moving_centers"), _CENTER_SCHEMA)
    if not state_table.has(0):
        listings = read_listings(spark, data_dir)
        initial_centers = join_group_values(
            fit_kmeans(listings, POINT_COLUMNS),
            listings.agg(F.max("crawled_at").cast("date").alias("as_of")),
        )
        initial_columns = {
            "step": F.lit(0),
            "period": F.lit(None).cast("date"),
            "weight": F.col("size"),
            "absorbed": F.lit(0),
        }
        state_table.append(
            begin_period(initial_centers).withColumns(initial_columns), 0
        )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # Always start from the previous batch's state so that replaying a batch is idempotent.
        state_table.append(
            _compute_next_steps(state_table.batch(batch_id), materialize(updates)),
            batch_id + 1,
        )

    date_columns = {
        "day": F.coalesce("crawled_at", "received_at").cast("date"),
        "period": F.trunc("received_at", "month"),
    }
    dated_updates = _usable_updates(spark, data_dir).withColumns(date_columns)
    process_deduplicated_updates(
        dated_updates,
        [*date_columns, *POINT_COLUMNS],
        workspace,
        "moving_centers",
        process_batch,
    )
    center_history = latest_per_key(
        state_table.read_with_batch_ids(), ["step", "cluster"], ["batch"]
    )
    return center_history.select(
        "step",
        "cluster",
        *center_columns(),
        "weight",
        "as_of",
        F.col("absorbed").alias("updates"),
    )


def _compute_next_steps(previous_steps: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply current-period and late updates to the latest step, then add a new step for each later period."""
    step, current_period = previous_steps.agg(F.max("step"), F.max("period")).first()
    state = previous_steps.filter(F.col("step") == step)
    states_by_step = {step: state}
    effective_period = F.greatest("period", F.lit(current_period).cast("date"))
    for period in (
        sorted(updates.agg(F.collect_set(effective_period)).first()[0])
        if step is not None
        else ()
    ):
        if period != current_period:
            step, state = step + 1, begin_period(state)
        state = materialize(
            update_centers(
                state,
                updates.filter(effective_period == period),
                POINT_COLUMNS,
                "day",
                HALF_LIFE_DAYS,
            )
        )
        states_by_step[step] = state.withColumns(
            {"step": F.lit(step), "period": F.lit(period)}
        )
    return union_all(states_by_step.values()).coalesce(1)
