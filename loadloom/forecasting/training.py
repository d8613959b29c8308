"""Tree model training utilities: deterministic training sets and batched, resumable fitting."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from typing import TypeVar

import pyarrow as pa
from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions.columns import ColumnOrName, as_column
from loadloom.plans.blocks import Batches, Blocks, coalesce_batches
from loadloom.plans.threads import CONCURRENT_JOBS
from loadloom.plans.workspace import file_system, materialize

# Number of model pairs fitted concurrently.
FIT_BATCH_SIZE = CONCURRENT_JOBS // 2
# Tree fitting runs hundreds of short passes, so use only one core per this many rows.
SMALL_PARTITION_ROWS = 25_000
LARGE_PARTITION_ROWS = 2_000_000

Model = TypeVar("Model")


def steady(value: ColumnOrName) -> Column:
    """Round to single precision so that upstream summation order cannot change a tree split."""
    return F.nanvl(as_column(value).cast("float").cast("double"), F.lit(0.0))


def feature_vector(columns: Iterable[ColumnOrName]) -> Column:
    """Assemble numeric columns into an MLlib feature vector."""
    return array_to_vector(F.array(*map(steady, columns)))


def feature_array(columns: Iterable[ColumnOrName]) -> Column:
    """Assemble the same values as :func:`feature_vector` into a float array of half the size."""
    return F.array(*[steady(column).cast("float") for column in columns])


def build_training_set(
    rows: DataFrame,
    feature_cols: Sequence[str],
    label_cols: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Materialize the feature vector and label columns in a deterministic row order."""
    ordered = arranged(rows, [*feature_cols, *label_cols], row_count)
    return materialize(
        ordered.select(feature_vector(feature_cols).alias("features"), *label_cols)
    )


def arranged(rows: DataFrame, numeric_cols: Sequence[str], row_count: int) -> DataFrame:
    """Round ``numeric_cols`` with :func:`steady`, then repartition and sort by all columns.

    MLlib samples bins by partition and row position, so a seeded fit is only reproducible when
    both are deterministic.
    """
    rounded = rows.withColumns({name: steady(name) for name in numeric_cols})
    partitioned = rounded.repartition(
        _choose_num_partitions(rows, row_count), *rows.columns
    )
    return partitioned.sortWithinPartitions(*rows.columns)


def drawn_by_position(rows: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample exactly the rows MLlib would, so that the same seed produces the same model."""
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = rows._jdf.javaRDD().sample(False, share, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def sample_in_training_order(
    rows: Blocks, sort_cols: Sequence[str], row_count: int, share: float, seed: int
) -> DataFrame:
    """Return the :func:`drawn_by_position` sample of :func:`arranged` rows without a full sort.

    The ``row_hash`` column determines each row's partition. Positions are sampled from the row
    counts per partition and leading sort key, and only groups with a sampled position are sorted.
    """
    num_partitions = _choose_num_partitions(rows.stored, row_count)
    keys = [sort_cols[0], "_partition"]

    def assign_partitions(batches: Batches) -> Iterator[pa.Table]:
        for table in coalesce_batches(batches):
            partition_ids = table["row_hash"].to_numpy() % num_partitions
            yield table.select(sort_cols).append_column(
                "_partition", pa.array(partition_ids)
            )

    def count_by_group(batches: Batches) -> Batches:
        for table in assign_partitions(batches):
            groups = table.group_by(keys, use_threads=False)
            yield from groups.aggregate([([], "count_all")]).to_batches()

    counts = rows.map(
        count_by_group,
        rows.fields(sort_cols[0]).add("_partition", "integer").add("n", "long"),
    )
    sizes = counts.groupBy(*keys).agg(F.sum("n").cast("int").alias("n"))
    ordered = sizes.repartitionById(num_partitions, "_partition").sortWithinPartitions(
        sort_cols[0]
    )
    positions = ordered.select(
        *keys, F.explode(F.sequence(F.lit(1), "n")).alias("_rank")
    )
    sampled = materialize(drawn_by_position(positions, share, seed))
    sampled_keys = sampled.select(*keys).toArrow()

    def filter_sampled_groups(batches: Batches) -> Batches:
        for table in assign_partitions(batches):
            matched = table.join(
                sampled_keys, keys, join_type="left semi", use_threads=False
            )
            yield from matched.combine_chunks().to_batches()

    candidates = rows.map(
        filter_sampled_groups, rows.fields(*sort_cols).add("_partition", "integer")
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols[1:]))
    return (
        candidates.withColumn("_rank", rank)
        .join(F.broadcast(sampled), sampled.columns)
        .select(*sort_cols)
    )


def iter_group_batches(
    rows: DataFrame, group_col: Column, group_ids: Sequence[int]
) -> Iterator[dict[int, DataFrame]]:
    """Yield each group's rows, keyed by group ID, in batches of up to :data:`FIT_BATCH_SIZE`.

    ``group_ids`` must be in ascending order. Long lists are split recursively to avoid a full scan
    per group.
    """
    if len(group_ids) <= FIT_BATCH_SIZE:
        yield {group_id: rows.filter(group_col == group_id) for group_id in group_ids}
        return
    rows, size = materialize(rows), FIT_BATCH_SIZE * math.ceil(
        len(group_ids) / FIT_BATCH_SIZE**2
    )
    for chunk in (
        group_ids[start : start + size] for start in range(0, len(group_ids), size)
    ):
        yield from iter_group_batches(
            rows.filter(group_col.between(chunk[0], chunk[-1])), group_col, chunk
        )


def fit_or_load(
    estimator: Predictor,
    training_set: DataFrame,
    model_class: type[Model],
    cache_dir: str | None,
    hashes: DataFrame | None = None,
) -> Model:
    """Load a matching model from ``cache_dir``, or fit one and save it there.

    The cache key covers all estimator parameters and training rows, and only completed saves are
    loaded. Caching is skipped if ``cache_dir`` is None. ``hashes`` optionally provides a
    precomputed hash of each row's features and label.
    """
    if cache_dir is None:
        return estimator.fit(training_set)
    if hashes is None:
        hashes = training_set.select(F.xxhash64("features", estimator.getLabelCol()))
    checksum = tuple(
        hashes.agg(F.count("*"), F.sum(hashes[0].cast("decimal(20, 0)"))).first()
    )
    parameters = sorted(
        (key.name, value) for key, value in estimator.extractParamMap().items()
    )
    prefix = (
        f"{cache_dir}/{sha256(repr((parameters, checksum)).encode()).hexdigest()[:32]}"
    )

    fs, hadoop_path = file_system(training_set.sparkSession, cache_dir)
    if success_markers := fs.globStatus(hadoop_path(f"{prefix}-*/_FINISHED")):
        return model_class.load(success_markers[0].getPath().getParent().toString())
    model = estimator.fit(training_set)
    path = f"{prefix}-{uuid.uuid4().hex}"
    model.save(path)
    fs.createNewFile(hadoop_path(path, "_FINISHED"))
    return model


def _choose_num_partitions(rows: DataFrame, row_count: int) -> int:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        min(cores, math.ceil(row_count / SMALL_PARTITION_ROWS)),
        math.ceil(row_count / LARGE_PARTITION_ROWS),
    )
