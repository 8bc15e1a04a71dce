"""Replay historical data through a streaming job to backfill its tables or test a change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import StructType

from loadtally.streaming.jobs import StreamJob


def replay(
    job: StreamJob,
    history_df: DataFrame,
    arrival_col: Column | str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay ``history_df`` through a new job in equal-width ranges of the non-null integer ``arrival_col``.

    Rows are appended unchanged to ``<job.folder>/inbox``. The stream stops after each range and restarts
    from its checkpoint, as a scheduled job would. Returns the job's final result.
    """
    arrival_col = col(arrival_col) if isinstance(arrival_col, str) else arrival_col
    schema = (
        StructType.fromDDL(job.input_schema)
        if isinstance(job.input_schema, str)
        else job.input_schema
    )
    min_arrival, max_arrival = history_df.agg(
        zeroifnull(F.min(arrival_col)), zeroifnull(F.max(arrival_col))
    ).first()
    step = (max_arrival - min_arrival) // num_batches + 1
    input_dir = f"{job.folder}/inbox"
    for start in range(min_arrival, max_arrival + 1, step):
        history_df.filter(arrival_col.between(start, start + step - 1)).select(
            schema.names
        ).write.parquet(input_dir, "append")
        job.catch_up(input_dir)
    return job.read()
