"""One alert per loan, as soon as a delivery first shows it in default."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loanlake.functions.credit import is_in_default
from loanlake.functions.text import strip_text

ALERT = "loan_id string, alerted_at timestamp_ntz, days_past_due long"


def _first_deliveries(rows: pd.DataFrame) -> pd.DataFrame:
    """Per loan its earliest delivery, and the most days past due in that."""
    if len(rows) < 2:  # most loans come with one row, and sorting that costs a millisecond each
        return rows
    ordered = rows.sort_values(["loan_id", "alerted_at", "days_past_due"], ascending=[True, True, False])
    return ordered.drop_duplicates("loan_id")


def default_alerts(events: DataFrame) -> DataFrame:
    """A stream of alerts from a stream of events in order of delivery.

    ``alerted_at`` is the ``ingest_timestamp`` of the first delivery with the loan more than 30 days past
    due, ``days_past_due`` the most that this delivery shows.  The state store remembers every loan
    that was alerted, so later rows, repeats, late events and cures change nothing, also after a
    restart.  Events without a loan are left out.

    Each task sends at most one row per loan and Arrow batch on to the state, whatever a loan's share of
    the events.
    """
    late = events.where(F.col("loan_id").isNotNull() & is_in_default(F.col("days_past_due"))).select(
        strip_text(F.col("loan_id")).alias("loan_id"), F.col("ingest_timestamp").alias("alerted_at"), F.col("days_past_due").cast("long")
    )

    def reduce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(_first_deliveries, batches)

    def alert(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            return
        found = [_first_deliveries(rows) for rows in batches if len(rows)]
        if found:
            state.update((True,))
            yield found[0] if len(found) == 1 else _first_deliveries(pd.concat(found))

    return late.mapInPandas(reduce_batches, ALERT).groupBy("loan_id").applyInPandasWithState(
        alert, ALERT, "alerted boolean", "append", GroupStateTimeout.NoTimeout
    )


def run_default_alerts(events: DataFrame, path: str, checkpoint: str) -> None:
    """Appends the alerts of all events that have arrived to a Parquet table, then stops."""
    alerts = default_alerts(events).writeStream.format("parquet").outputMode("append")
    alerts.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path).awaitTermination()
