"""Replay stored rows through a streaming job for backfills or testing."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.streaming.job import StreamJob, read_feed


def split_out_of_order(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into batches by hash rather than by time, so that most rows arrive late."""
    batch_index = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    return [df.filter(batch_index == i) for i in range(num_batches)]


def split_in_time_order(
    df: DataFrame, time_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into batches of roughly equal size, ordered by ``time_col``."""
    time_micros = F.unix_micros(time_col)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = sorted(
        set(df.agg(F.percentile_approx(time_micros, quantiles)).first()[0] or [])
    )
    return _split_at_boundaries(df, time_micros, boundaries[:-1])


def replay(job: StreamJob, batches: Iterable[DataFrame]) -> DataFrame:
    """Write each batch to the job's landing directory and process it, then return the result.

    Each DataFrame becomes one micro-batch, and the job restarts from its checkpoint between them.
    """
    landing_path = f"{job.folder}/landing"
    for batch in batches:
        batch.write.mode("append").parquet(landing_path)
        job.catch_up(read_feed(job.spark, landing_path, job.feed_table))
    return job.result()


def _split_at_boundaries(
    df: DataFrame, time_micros: Column, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split rows at inclusive upper ``boundaries``; null timestamps go in the first batch."""
    if not boundaries:
        return [df]
    return [
        df.filter(time_micros.isNull() | (time_micros <= boundaries[0])),
        *[
            df.filter((time_micros > start) & (time_micros <= end))
            for start, end in pairwise(boundaries)
        ],
        df.filter(time_micros > boundaries[-1]),
    ]
