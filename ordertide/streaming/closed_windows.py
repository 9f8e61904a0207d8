"""Append each metric row once, when its window closes, for consumers that can't handle updates.

Windows are assigned by event time but closed by arrival time, so a producer whose clock runs ahead
can't close them early. Spark's watermark can't use a separate column for each, nor expose the late
rows it drops. The job therefore keeps open windows in a small state table inside its checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.metrics import metric_rows, aggregate_product_totals
from ordertide.operators.orders import (
    LATENESS_SECONDS,
    window_close_time,
    incomplete_orders,
    assign_order_windows,
)
from ordertide.scratch import cached
from ordertide.session import run_concurrently
from ordertide.sources.store import MetricsStore
from ordertide.sources.table import BatchId
from ordertide.streaming.runner import Job, Run
from ordertide.streaming.state import Clock, ProductSales


def stream_closed_windows(
    landed: DataFrame,
    table_folder: str,
    run: Run,
    lateness_seconds: int = LATENESS_SECONDS,
) -> Job:
    """Append a window's metrics once any row arrives at least ``lateness_seconds`` after its end.

    Orders for a closed window are quarantined as late orders, and can be recovered with
    :func:`~ordertide.plans.late_repair.repair_late_orders`.
    """
    spark = landed.sparkSession
    store = MetricsStore.in_folder(spark, table_folder)
    quarantine = store.quarantine
    open_sales = ProductSales(spark, run)
    clock = Clock(spark, run)
    close_time = window_close_time(lateness_seconds)

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        """Append to each output idempotently, and commit the state only after all appends succeed.

        The batch is rescanned for each output, which is cheaper than caching it.
        """
        if open_sales.table.has_applied(batch):
            return
        previous_watermark, watermark = clock.advance(
            batch_df, F.col("received_at"), batch
        )
        orders = assign_order_windows(batch_df)
        is_late = F.greatest("received_at", previous_watermark) >= close_time
        new_sales = open_sales.reduce(orders.filter(~is_late))
        per_product = open_sales.per_product(open_sales.read().unionByName(new_sales))

        with cached(
            metric_rows(
                aggregate_product_totals(per_product.filter(close_time <= watermark))
            )
        ) as metrics:
            valid, invalid = store.split(metrics)
            run_concurrently(
                spark,
                lambda: store.table.append(valid, batch),
                lambda: quarantine.metric_rows.append(invalid, batch),
                lambda: quarantine.late_orders.append(orders.filter(is_late), batch),
                lambda: quarantine.incomplete_orders.append(
                    incomplete_orders(batch_df), batch
                ),
            )
        open_sales.add(new_sales, batch, keep=close_time > watermark)

    return Job(run, store.table.read).start("orders", landed, write_batch)
