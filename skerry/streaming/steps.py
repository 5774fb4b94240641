"""Split a large streaming micro-batch into ordered steps of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.session import get_max_messages_per_step
from skerry.sources.storage import write_json_atomic, exists, read_json
from skerry.workspace import scratch_folder


def split_batch(
    df: DataFrame, order_col: Column, plan_dir: str, batch_id: int
) -> Iterator[tuple[int, DataFrame]]:
    """Split a materialized batch into ranges of ``order_col``, yielding each step's ID and rows.

    Step IDs continue from the previous batch, and each step has roughly ``spark.skerry.messagesPerStep``
    rows or fewer. The range boundaries are saved to ``plan_dir`` first, so a batch that is retried after
    a crash produces the same steps and skips those already completed.
    """
    spark = df.sparkSession
    if not exists(spark, f"{plan_dir}/{batch_id}.json"):
        write_json_atomic(
            spark,
            f"{plan_dir}/{batch_id}.json",
            _plan_splits(df, order_col, f"{plan_dir}/{batch_id - 1}.json", batch_id),
        )
    plan = read_json(spark, f"{plan_dir}/{batch_id}.json")
    if not plan["cuts"]:
        yield plan["first"], df
        return

    staging_dir = scratch_folder(spark, "steps")
    step_offset = F.size(
        F.filter(F.lit(plan["cuts"]), lambda boundary: boundary < order_col)
    )
    steps_df = df.withColumn("step", plan["first"] + step_offset)
    steps_df.write.partitionBy("step").parquet(staging_dir)
    staged_df = spark.read.schema(steps_df.schema).parquet(staging_dir)
    for step in range(plan["first"], plan["next"]):
        if not exists(spark, f"{plan_dir}/finished-{step}.json"):
            yield step, staged_df.filter(F.col("step") == step).drop("step")
            write_json_atomic(spark, f"{plan_dir}/finished-{step}.json", {})


def _plan_splits(
    df: DataFrame, order_col: Column, previous_plan_path: str, batch_id: int
) -> dict[str, Any]:
    spark = df.sparkSession
    first_step = (
        read_json(spark, previous_plan_path)["next"]
        if exists(spark, previous_plan_path)
        else batch_id
    )
    num_steps = math.ceil(df.count() / get_max_messages_per_step(spark))
    probabilities = [step / num_steps for step in range(1, num_steps)]
    quantiles = (
        df.agg(F.percentile_approx(order_col, probabilities, 100 * num_steps)).first()[
            0
        ]
        if probabilities
        else None
    )
    boundaries = sorted(set(quantiles or ()))
    return {
        "first": first_step,
        "cuts": boundaries,
        "next": first_step + len(boundaries) + 1,
    }
