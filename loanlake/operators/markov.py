"""Long-run distribution of loans over delinquency buckets from the roll-rate matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from loanlake.schema import DPD_BUCKETS


def steady_state(spark: SparkSession, roll_rates: DataFrame, tol: float = 1e-12, max_steps: int = 100_000) -> DataFrame:
    """Iterate p <- p P from equal mass until no state moves by more than ``tol``.

    The matrix has at most one row and column per delinquency bucket (seven),
    a size fixed by the bucket definition rather than by the data, so it is
    collected and iterated on the driver.  A state without outgoing
    transitions keeps its mass.
    """
    rows = roll_rates.select("from_bucket", "to_bucket", "share").collect()
    states = sorted({r["from_bucket"] for r in rows} | {r["to_bucket"] for r in rows})
    if len(states) > len(DPD_BUCKETS):
        raise ValueError(f"unexpected states {states}")
    index = {s: i for i, s in enumerate(states)}
    p_matrix = np.zeros((len(states), len(states)))
    for r in rows:
        p_matrix[index[r["from_bucket"]], index[r["to_bucket"]]] = r["share"]
    for s, i in index.items():
        if p_matrix[i].sum() == 0:
            p_matrix[i, i] = 1.0
    p = np.full(len(states), 1.0 / len(states)) if states else np.zeros(0)
    for _ in range(max_steps):
        nxt = p @ p_matrix
        if np.max(np.abs(nxt - p), initial=0.0) <= tol:
            p = nxt
            break
        p = nxt
    return spark.createDataFrame([(s, float(p[index[s]])) for s in states], "bucket string, share double")
