"""Shared helpers for corpus operators: reading tables, building row keys and joining decisions.

Operators compute their decisions on narrow tables of hashes and counts. The text itself is not
shuffled before the final join with those decisions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.plans.skew import lookup_join, get_shuffle_partitions, sparse_join
from loadloom.plans.workspace import materialize
from loadloom.sources.tables import table_path

ROW_KEY = "row"
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
COPIES_PER_TASK = 64


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table such as ``documents`` or ``embeddings`` from a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def row_key(*columns: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``columns``, allowing null or duplicate ids."""
    digest = F.xxhash64(*[F.xxhash64(name) for name in columns])
    return F.struct(F.col("doc_id").alias("doc_id"), digest.alias("digest"))


def join_decisions(
    df: DataFrame,
    key: Column,
    decisions: DataFrame,
    how: str = "left",
    *,
    sparse: bool = False
) -> DataFrame:
    """Join ``decisions`` to ``df``, matching their :data:`ROW_KEY` column against ``key``.

    Decision columns replace input columns of the same name. All other columns pass through,
    regardless of name. Use ``sparse`` when few rows have decisions, to avoid shuffling the rest.
    """
    decision_columns = [name for name in decisions.columns if name != ROW_KEY]
    passthrough_columns = [
        F.col("_all")[name].alias(name)
        for name in df.columns
        if name.lower() not in decision_columns
    ]
    wrapped = df.select(key.alias(ROW_KEY), F.struct("*").alias("_all"))
    join = sparse_join if sparse else lookup_join
    return join(wrapped, decisions, [ROW_KEY], how).select(
        *passthrough_columns, *decision_columns
    )


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its shuffle files immediately.

    Spark reads the setting when a DataFrame is created, so it is enabled only for that call.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df_with_cleanup = df.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df_with_cleanup)


def replicate(df: DataFrame, copies: int, name: str) -> DataFrame:
    """Replicate each of a few large rows, adding a zero-based copy index in column ``name``.

    Large copy counts are fanned out in stages to limit how many copies of a row one task writes.
    """
    if copies <= COPIES_PER_TASK:
        return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    intermediate = replicate(df, -(-copies // COPIES_PER_TASK), name).repartition(
        get_shuffle_partitions(df)
    )
    first_index = F.col(name) * COPIES_PER_TASK
    last_index = F.least(first_index + COPIES_PER_TASK, F.lit(copies)) - 1
    return intermediate.withColumn(name, F.explode(F.sequence(first_index, last_index)))
