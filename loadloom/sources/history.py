"""The hourly history table, with one register record per meter and period start."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.numbers import replace_nans_with_null
from loadloom.functions.times import WEEK
from loadloom.plans.ordered import deduplicate_by_precedence
from loadloom.plans.threads import run_concurrently
from loadloom.plans.workspace import materialize
from loadloom.schemas import TABLE_SCHEMAS
from loadloom.sources.dated import DatedTable
from loadloom.sources.payloads import RECENCY_COLUMNS, RECENCY_SCHEMA
from loadloom.sources.tables import empty_table
from loadloom.sources.versioned import AppendTable

PERIOD_KEYS = ["meter_id", "start_time"]
_RECORD_SCHEMA = f"{TABLE_SCHEMAS['hourly_readings']}, {RECENCY_SCHEMA}"


def get_latest_records(fetched_df: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each meter and period start."""
    return deduplicate_by_precedence(
        fetched_df.dropna(subset=PERIOD_KEYS), PERIOD_KEYS, RECENCY_COLUMNS
    )


class HourlyHistory:
    """Stores the history in ``base_dir``, with a quarantine table for records with no start time.

    Fetched records track their source response, so merges are idempotent and the resulting
    values do not depend on the order in which responses are merged.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.records = DatedTable(
            spark,
            f"{base_dir}/records",
            f"{_RECORD_SCHEMA}, merge_action string",
            PERIOD_KEYS,
            "start_time",
            precedence=RECENCY_COLUMNS,
            period=WEEK,
        )
        self.quarantine = AppendTable(spark, f"{base_dir}/quarantine", _RECORD_SCHEMA)

    def load(self, initial_df: DataFrame) -> None:
        """Initialize the history from existing records; a no-op if already initialized.

        Duplicates for a period are resolved by highest energy import, then highest energy export.
        """
        records_df = empty_table(self.spark, _RECORD_SCHEMA).unionByName(
            replace_nans_with_null(initial_df), allowMissingColumns=True
        )
        priority_cols = ["energy_import", "energy_export"]
        tiebreak_cols = initial_df.drop(*PERIOD_KEYS, *priority_cols).columns
        deduped_df = deduplicate_by_precedence(
            records_df.dropna(subset=PERIOD_KEYS),
            PERIOD_KEYS,
            [*priority_cols, *tiebreak_cols],
        )
        run_concurrently(
            self.spark,
            lambda: self.records.upsert(
                deduped_df.withColumn("merge_action", F.lit("kept")), 0
            ),
            lambda: self.quarantine.append(
                records_df.filter(F.col("start_time").isNull()), 0
            ),
        )

    def merge(self, fetched_df: DataFrame, initial_df: DataFrame | None = None) -> None:
        """Upsert fetched records; the latest fetch overrides earlier ones and the initial load.

        ``merge_action`` marks each upserted record as ``inserted`` or ``updated``. Only directories
        that contain an updated record are rewritten, and none is shuffled. If given, ``initial_df``
        is passed to :meth:`load` first, while the fetched records are being prepared.
        """
        (missing_start_df, updates_df), _ = run_concurrently(
            self.spark,
            lambda: self._prepared(fetched_df),
            lambda: None if initial_df is None else self.load(initial_df),
        )
        new_quarantine_df = missing_start_df.join(
            self.quarantine.read(), ["response_id", "item_index"], "left_anti"
        )
        on_replace = {"merge_action": F.lit("updated")}
        run_concurrently(
            self.spark,
            lambda: self.records.upsert(
                updates_df, self.records.next_version(), on_replace
            ),
            lambda: self.quarantine.append(
                new_quarantine_df, self.quarantine.next_version()
            ),
        )

    def read(self) -> DataFrame:
        """Return the history with each record's ``merge_action``."""
        return self.records.read().drop(*RECENCY_COLUMNS)

    def _prepared(self, fetched_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split fetched records into those with no start time and the latest record per key."""
        fetched_df = materialize(fetched_df)
        latest_df = get_latest_records(fetched_df).withColumn(
            "merge_action", F.lit("inserted")
        )
        missing_start_df = fetched_df.filter(F.col("start_time").isNull())
        return missing_start_df, materialize(latest_df.select(*self.records.columns))
