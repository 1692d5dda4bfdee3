"""Streaming jobs over raw sales records: ``record_id``, ``received_at`` and the sales columns as strings.

Each call processes the available data and stops; the next call resumes from the checkpoint. None of
the jobs uses a watermark, so late records are never dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallydock.functions.fingerprints import row_digest
from tallydock.functions.values import (
    DATE,
    normalize_currency_code,
    overflow_safe_sum_sql,
)
from tallydock.operators.sales import SalesDimensions, with_revenue
from tallydock.operators.scaling import drop_local_duplicates, max_row_per_key
from tallydock.operators.validation import (
    REASONS,
    validate_rows,
    cast_to_declared_types,
)
from tallydock.plans.incremental import merge_rows
from tallydock.plans.load import stage_rows
from tallydock.session import force_evaluation, run_concurrently, session_defaults
from tallydock.sinks.warehouse import Warehouse, rejects_table_name
from tallydock.storage import Folder
from tallydock.streaming.progress import (
    MicroBatch,
    merge_batch_totals,
    run_available_now,
)
from tallydock.tables import (
    RAW_RECORD_SCHEMA,
    RECORD_VERSION,
    SALE_KEY,
    SALES,
    SALES_COLUMNS,
    SALES_WITH_IDS,
    TableSpec,
)

ACCEPTED_SALES = "accepted_sales"
HOURLY_INTAKE = "hourly_intake"
CURRENT_SALES = "current_sales"
FIRST_SEEN_RECORDS = "first_seen_records"
DAILY_SALES = "daily_sales"
ENRICHED_SALES = "enriched_sales"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the key count would cost a second lookup for every record.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_record_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream raw records from the Parquet files that arrive in ``input_dir``."""
    reader = spark.readStream.schema(RAW_RECORD_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(Folder.at(spark, input_dir).pattern)


def validate_sales(records: DataFrame, warehouse: Warehouse) -> None:
    """Route each record to ``accepted_sales`` or its rejects table, and count it in ``hourly_intake``."""
    hour_columns = ["received_day", "received_hour"]
    metric_conditions = {
        "accepted_rows": f"{REASONS} IS NULL",
        "rejected_rows": f"{REASONS} IS NOT NULL",
        "type_fault_rows": f"contains({REASONS}, ':type')",
        "width_fault_rows": f"contains({REASONS}, ':width')",
    }

    def sum_by_hour(counts: DataFrame) -> DataFrame:
        return counts.groupBy(hour_columns).agg(
            *(F.sum(name).alias(name) for name in metric_conditions)
        )

    def validate_batch(batch: MicroBatch) -> None:
        staged = stage_rows(warehouse, ACCEPTED_SALES, batch.rows, SALES)
        rejected, accepted = map(warehouse.read_staged, staged)
        results = rejected.select("received_at", REASONS).union(
            accepted.selectExpr("received_at", "NULL")
        )
        counts = results.selectExpr(
            "date(received_at) AS received_day",
            "hour(received_at) AS received_hour",
            *(
                f"IF({condition}, 1L, 0L) AS {name}"
                for name, condition in metric_conditions.items()
            ),
        )
        merge_batch_totals(warehouse, HOURLY_INTAKE, counts, sum_by_hour, batch.load_id)
        warehouse.publish_appended(staged, batch.load_id)

    run_available_now(records, warehouse, "validate_sales", validate_batch)


def upsert_sales(records: DataFrame, warehouse: Warehouse) -> None:
    """Upsert each sale's latest record into ``current_sales``; records without a valid key go to its rejects table.

    Each stored row includes its version, so stale or replayed records have no effect.
    """
    key_spec = TableSpec(
        CURRENT_SALES, tuple(f for f in SALES.fields if f.name in SALE_KEY)
    ).requiring(SALE_KEY)

    def upsert_batch(batch: MicroBatch) -> None:
        accepted, rejected = validate_rows(batch.rows, key_spec)
        latest = max_row_per_key(
            cast_to_declared_types(accepted, SALES_WITH_IDS), SALE_KEY, RECORD_VERSION
        )
        writes = [
            partial(
                warehouse.append,
                rejects_table_name(CURRENT_SALES),
                rejected,
                batch.load_id,
            ),
            partial(
                merge_rows, warehouse, CURRENT_SALES, latest, SALE_KEY, RECORD_VERSION
            ),
        ]
        run_concurrently(warehouse.spark, writes)

    run_available_now(records, warehouse, "upsert_sales", upsert_batch)


def drop_resent_records(records: DataFrame, warehouse: Warehouse) -> None:
    """Deduplicate records on their sales columns, and append first occurrences to ``first_seen_records``.

    State never expires, so it holds only a digest per record and is stored in RocksDB rather than
    on the heap, unless the session configures another state store.
    """
    hashed = records.select(*SALES_COLUMNS, row_digest(SALES_COLUMNS).alias("digest"))
    deduplicated = (
        drop_local_duplicates(hashed, "digest")
        .dropDuplicates(["digest"])
        .drop("digest")
    )

    def append_batch(batch: MicroBatch) -> None:
        if not warehouse.append(FIRST_SEEN_RECORDS, batch.rows, batch.load_id):
            # A replayed batch's rows are already stored, but its state is committed only if it is evaluated.
            force_evaluation(batch.rows)

    with session_defaults(records.sparkSession, _ROCKSDB_STATE_SETTINGS):
        run_available_now(deduplicated, warehouse, "drop_resent_records", append_batch)


def total_daily_sales(records: DataFrame, warehouse: Warehouse) -> None:
    """Maintain ``daily_sales``: row count, units and amount per sale day and currency. Overflowing totals are null."""
    amount_sql = "CAST(quantity AS DECIMAL(19, 0)) * CAST(price_sold_per_device AS DECIMAL(19, 0))"
    totals = (
        cast_to_declared_types(records, SALES)
        .groupBy(
            DATE.read("sales_date").alias("sale_day"),
            normalize_currency_code("sold_currency").alias("currency"),
        )
        .agg(
            count("*").alias("sale_rows"),
            expr(
                f"try_cast(coalesce({overflow_safe_sum_sql('quantity')}, 0) AS BIGINT) AS units"
            ),
            expr(f"try_sum(coalesce({amount_sql}, 0)) AS amount"),
        )
    )

    def overwrite_totals(batch: MicroBatch) -> None:
        warehouse.replace(DAILY_SALES, batch.rows, load_id=batch.load_id)

    run_available_now(
        totals, warehouse, "daily_sales", overwrite_totals, output_mode="complete"
    )


def enrich_sales(
    records: DataFrame, warehouse: Warehouse, dimensions: SalesDimensions
) -> None:
    """Append each record to ``enriched_sales`` with its customer, country and revenue in USD."""

    def enrich_batch(batch: MicroBatch) -> None:
        revenue_df = with_revenue(
            cast_to_declared_types(batch.rows, SALES_WITH_IDS), dimensions.usd
        )
        enriched = dimensions.customers.attach(
            dimensions.locations.attach(revenue_df)
        ).select(
            "record_id",
            "customer_id",
            "customer_name",
            "country_id",
            "country",
            "revenue_usd",
        )
        warehouse.append(ENRICHED_SALES, enriched, batch.load_id)

    run_available_now(records, warehouse, "enrich_sales", enrich_batch)
