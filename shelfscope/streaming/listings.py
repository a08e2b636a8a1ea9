"""Tables maintained incrementally from the crawler's feed of listing updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.numbers import finite_or_null, finite_positive_or_null
from shelfscope.functions.words import distinct_words
from shelfscope.operators.itemsets import mine_frequent_itemsets
from shelfscope.operators.prepare import has_basket
from shelfscope.operators.profile import pooled_range, positive_range
from shelfscope.plans.inputs import (
    POINT_COLUMNS,
    PRICE_SUPPORT,
    RATING,
    is_removed,
    with_measures,
)
from shelfscope.plans.mining import itemset_text
from shelfscope.plans.updates import VERSION_ORDER, quarantined_updates, undated_updates
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.tables import stream_table
from shelfscope.streaming.copies import (
    LAST_BATCH,
    merge_batch_totals,
    process_deduplicated_updates,
)
from shelfscope.streaming.runner import process_pending_batches
from shelfscope.workspace import Workspace

__all__ = ["stream_current_listings", "stream_daily_profile", "stream_pricing_itemsets"]

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

_CURRENT_SCHEMA = (
    "app_id bigint, update_id bigint, developer string, pricing_hint string, rating_num double, reviews_num double, "
    "is_removed boolean, crawled_at timestamp_ntz"
)
_DAILY_SCHEMA = (
    "crawl_date date, total_rows bigint, removed_rows bigint, late_rows bigint, rated_rows bigint, "
    f"min_rating double, max_rating double, {LAST_BATCH} bigint"
)
_PHRASE_SCHEMA = f"month date, pricing_hint string, weight bigint, {LAST_BATCH} bigint"
_PATTERN_SCHEMA = "month date, itemset string, freq bigint, baskets bigint"


def stream_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listing updates with numeric measures, without deduplicating redelivered messages."""
    return with_measures(stream_table(spark, data_dir, "listing_updates"))


def stream_current_listings(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Maintain the latest known state of each app. An older update never overwrites a newer one."""
    workspace = Workspace.at(spark, base_dir)
    listings_table = KeyedTable(
        spark,
        workspace.output("current_listings"),
        _CURRENT_SCHEMA,
        ["app_id"],
        VERSION_ORDER,
    )
    quarantine_table = quarantined_updates(spark, workspace, "undated_stream_updates")

    def write_batch(updates_df: DataFrame, _batch_id: int) -> None:
        quarantine_table.upsert(undated_updates(updates_df))
        cleaned_cols = {
            "is_removed": is_removed(),
            **{name: finite_or_null(F.col(name)) for name in POINT_COLUMNS},
        }
        listings_table.upsert(
            updates_df.filter(F.col("crawled_at").isNotNull()).withColumns(cleaned_cols)
        )

    process_pending_batches(
        stream_updates(spark, data_dir), workspace, "current_listings", write_batch
    )
    return listings_table.read()


def stream_daily_profile(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Maintain the total, removed, late and rated update counts and the range of valid ratings per crawl date."""
    workspace = Workspace.at(spark, base_dir)
    profile_table = KeyedTable(
        spark, workspace.output("daily_profile"), _DAILY_SCHEMA, ["crawl_date"], parts=1
    )
    rating = F.when(~is_removed(), F.col(RATING))
    count_exprs = {
        "total_rows": F.count("*"),
        "removed_rows": F.count_if(is_removed()),
        "late_rows": F.count_if(
            F.col("received_at") > F.col("crawled_at") + F.expr(LATENESS_THRESHOLD)
        ),
        "rated_rows": F.count(finite_positive_or_null(rating)),
    }

    def combine_totals(partials_df: DataFrame) -> DataFrame:
        valid_bounds = {
            bound: F.when(F.col("rated_rows") > 0, F.col(bound))
            for bound in ("min_rating", "max_rating")
        }
        sum_exprs = (F.sum(name).alias(name) for name in count_exprs)
        return (
            partials_df.withColumns(valid_bounds)
            .groupBy("crawl_date")
            .agg(*sum_exprs, *pooled_range("rating"))
        )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = updates_df.groupBy(
            F.col("crawled_at").cast("date").alias("crawl_date")
        ).agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            *positive_range(rating, "rating"),
        )
        merge_batch_totals(profile_table, batch_totals_df, batch_id, combine_totals)

    columns = [RATING, "is_removed", "crawled_at", "received_at"]
    process_deduplicated_updates(
        stream_updates(spark, data_dir),
        columns,
        workspace,
        "daily_profile",
        write_batch,
    )
    return profile_table.read().drop(LAST_BATCH)


def stream_pricing_itemsets(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Maintain the frequent word itemsets in each month's pricing phrases, with a minimum support of 20%.

    Counts are stored per distinct phrase, not per itemset, so an itemset that becomes frequent later has its full
    count. Months affected by a batch are re-mined from those counts, which also drops itemsets no longer frequent.
    """
    workspace = Workspace.at(spark, base_dir)
    phrases_table = KeyedTable(
        spark,
        workspace.state("pricing_patterns/phrases"),
        _PHRASE_SCHEMA,
        ["month", "pricing_hint"],
    )
    itemsets_table = KeyedTable(
        spark,
        workspace.output("pricing_patterns"),
        _PATTERN_SCHEMA,
        ["month", "itemset"],
        parts=1,
    )

    def sum_weights(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*phrases_table.keys).agg(
            F.sum("weight").alias("weight")
        )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        merge_batch_totals(
            phrases_table,
            sum_weights(updates_df.withColumn("weight", F.lit(1))),
            batch_id,
            sum_weights,
        )
        is_affected_month = F.col("month").isin(
            updates_df.agg(F.collect_set("month")).first()[0]
        )
        baskets_df = (
            phrases_table.read()
            .filter(is_affected_month)
            .withColumn("items", distinct_words(F.col("pricing_hint")))
        )
        itemsets_df = mine_frequent_itemsets(
            baskets_df, PRICE_SUPPORT, ["month"]
        ).select("month", itemset_text(), "freq", "baskets")
        itemsets_table.replace(
            itemsets_table.read().filter(~is_affected_month).unionByName(itemsets_df)
        )

    is_valid_basket = (
        has_basket("pricing_hint", keep_empty=True)
        & F.col("crawled_at").isNotNull()
        & ~is_removed()
    )
    month = F.trunc(F.col("crawled_at").cast("date"), "month")
    valid_updates_df = (
        stream_updates(spark, data_dir)
        .filter(is_valid_basket)
        .withColumn("month", month)
    )
    process_deduplicated_updates(
        valid_updates_df,
        ["month", "pricing_hint"],
        workspace,
        "pricing_patterns",
        write_batch,
    )
    return itemsets_table.read()
