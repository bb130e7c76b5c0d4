"""Input tables and their explicit schemas. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trovemark.functions.times import as_utc, to_utc_date, time_literal
from trovemark.sources import folders

# History tables are partitioned by day, then by batch. Compaction leaves one batch per day.
# Batches appended since the last compaction are stored in the null day partition.
HISTORY_DAY_COLUMN = "history_day"
BATCH_COLUMN = "batch"

# Config key that lets a single-machine session repartition small files across its cores.
SPREAD_SMALL_FILES_KEY = "spark.trovemark.spreadSmallFiles"

# The amount of compressed JSON that justifies a separate task, and the file size per core at which
# there are enough row groups for every core to scan one.
_PARSED_BYTES_PER_TASK = 128 * 2**10
_SCANNED_BYTES_PER_CORE = 4 * 2**20

# By default, a file stream silently skips files more than a week older than its latest file.
_UNLIMITED_FILE_AGE = "100000d"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.createDataFrame([], schema).limit(0)


def table_path(folder: str, name: str) -> str:
    """Return a table's path. Outputs use the same layout, so a job can read another's output."""
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Table:
    """A Parquet table, stored as a single file or an optionally partitioned directory."""

    name: str
    ddl: str

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table's declared columns from ``folder``."""
        return self._scan(spark, folder).select(self.columns)

    def read_with_batch(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the declared columns plus the ``batch`` partition column, if present."""
        df = self._scan(spark, folder)
        return df.select(
            [name for name in df.columns if name in (*self.columns, BATCH_COLUMN)]
        )

    def read_with_origin(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the declared columns plus ``origin``, a hash identifying each row's source file."""
        metadata_columns = [
            f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
        ]
        return self._scan(spark, folder).select(
            *self.columns, F.xxhash64(*metadata_columns).alias("origin")
        )

    def read_to_parse(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table for JSON parsing, repartitioning it if needed (see ``spread``)."""
        return self.spread(self.read(spark, folder), folder)

    def read_stream(
        self, spark: SparkSession, folder: str, options: Mapping[str, str]
    ) -> DataFrame:
        """Read the table as a stream of its existing and newly added files."""
        path = table_path(folder, self.name)
        if folders.get_file_size(spark, path) is not None:
            # A file stream requires a directory or a glob, so match a single file with a glob.
            path = table_path(folder, f"{{{self.name}}}")
        reader = spark.readStream.schema(self.schema).options(
            maxFileAge=_UNLIMITED_FILE_AGE, **options
        )
        return reader.parquet(path).select(self.columns)

    def spread(self, df: DataFrame, folder: str) -> DataFrame:
        """Repartition ``df`` across idle cores if enabled and the table is a single small file.

        Parsing is far more expensive than reading, and a scan cannot split a row group. Larger
        tables already use the whole cluster and are returned unchanged to avoid a shuffle.
        """
        if df.sparkSession.conf.get(SPREAD_SMALL_FILES_KEY, "false") != "true":
            return df
        file_size = (
            folders.get_file_size(df.sparkSession, table_path(folder, self.name)) or 0
        )
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(num_cores, file_size // _PARSED_BYTES_PER_TASK)
        if num_partitions < 2 or file_size >= num_cores * _SCANNED_BYTES_PER_CORE:
            return df
        return df.repartition(num_partitions)

    def _scan(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(table_path(folder, self.name))


@dataclass(frozen=True)
class History(Table):
    """An append-only event table. ``time`` is the name of its event time column."""

    time: str

    def read_days(
        self,
        spark: SparkSession,
        folder: str,
        first_day: date | None,
        last_day: date | None,
    ) -> DataFrame:
        """Read the rows in an inclusive date range. Pass ``None`` to leave either end unbounded.

        For a compacted table, only the matching day partitions and uncompacted batches are scanned.
        """

        def is_in_range(day: Column) -> Column:
            meets_lower_bound = day >= first_day if first_day else F.lit(True)
            return (
                meets_lower_bound & (day <= last_day) if last_day else meets_lower_bound
            )

        return self._read_where(spark, folder, is_in_range)

    def read_on(
        self, spark: SparkSession, folder: str, days: Collection[date]
    ) -> DataFrame:
        """Read the rows whose event date is in ``days``."""
        return self._read_where(spark, folder, lambda day: day.isin(*days))

    def _read_where(
        self, spark: SparkSession, folder: str, wanted: Callable[[Column], Column]
    ) -> DataFrame:
        df = self._scan(spark, folder)
        if HISTORY_DAY_COLUMN in df.columns:
            partition_day = F.col(HISTORY_DAY_COLUMN).cast("date")
            df = df.filter(wanted(partition_day) | partition_day.isNull())
        return df.filter(wanted(to_utc_date(self.time))).select(self.columns)

    def last_day(self, spark: SparkSession, folder: str) -> date | None:
        """Return the date of the latest event."""
        return self.read(spark, folder).agg(F.max(self.time).cast("date")).first()[0]

    def appended(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the batches that jobs have appended in ``folder``, if any.

        Their union with the source table, which is read in place, forms a working copy.
        """
        if folders.exists(spark, table_path(folder, self.name)):
            return self.read(spark, folder)
        return create_empty_df(spark, self.schema)


INVENTORY = Table(
    "inventory",
    """asset_id string, item_id string, buy_price decimal(18,9), buy_currency string,
    buy_date string, category string, purchase_channel string, quantity decimal(18,9),
    updated_at string, listing_url string""",
)
INVENTORY_PUTS = Table(
    "inventory_puts", "put_id bigint, put_at timestamp_ntz, item_json string"
)
PRICE_RESPONSES = Table(
    "price_responses",
    """response_id bigint, run_ts timestamp_ntz, asset_id string, item_id string, attempt int,
    status_code int, body string, elapsed_ms int""",
)
FX_RESPONSES = Table(
    "fx_responses",
    """response_id bigint, run_ts timestamp_ntz, currency string, endpoint string, attempt int,
    status_code int, body string, elapsed_ms int""",
)
TOPIC_RECORDS = Table(
    "topic_records",
    """topic string, partition_no int, offset_no bigint, msg_key string, payload string,
    appended_at timestamp_ntz""",
)
EVENT_ENVELOPES = Table(
    "event_envelopes", "envelope_id bigint, received_at timestamp_ntz, body string"
)
RUN_LOG = Table(
    "run_log",
    """invocation_id bigint, function_name string, ts timestamp_ntz, errors bigint,
    duration_ms double""",
)
ASSETS_HISTORY = History(
    "assets_history",
    """asset_id string, item_id string, buy_date date, buy_price double, buy_currency string,
    quantity bigint, category string, purchase_channel string, last_updated timestamp_ntz""",
    time="last_updated",
)
PRICES_HISTORY = History(
    "prices_history",
    "item_id string, price_usd double, timestamp timestamp_ntz",
    time="timestamp",
)
EXCHANGE_RATES = History(
    "exchange_rates",
    "from_currency string, to_currency string, rate double, source string, timestamp timestamp_ntz",
    time="timestamp",
)
HISTORIES = (ASSETS_HISTORY, PRICES_HISTORY, EXCHANGE_RATES)

# The unique key of a broker record. Rows with the same key are redeliveries.
RECORD_ID_COLUMNS = ("topic", "partition_no", "offset_no")


@dataclass(frozen=True)
class Histories:
    """The three history tables that the marts are built from."""

    assets: DataFrame
    prices: DataFrame
    rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Histories:
        return cls(*(history.read(spark, data_dir) for history in HISTORIES))

    @classmethod
    def working_copies(
        cls, spark: SparkSession, data_dir: str, output_dir: str
    ) -> Histories:
        """Union the history tables in ``data_dir`` with the batches appended in ``output_dir``."""
        return cls(
            *(
                h.read(spark, data_dir).union(h.appended(spark, output_dir))
                for h in HISTORIES
            )
        )

    @classmethod
    def before(cls, spark: SparkSession, data_dir: str, cutoff: datetime) -> Histories:
        """Read the rows with an event time strictly before ``cutoff``."""
        last_day = as_utc(cutoff).date()
        cutoff_ts = time_literal(cutoff)
        history_dfs = [
            history.read_days(spark, data_dir, None, last_day) for history in HISTORIES
        ]
        return cls(
            *(
                df.filter(F.col(h.time) < cutoff_ts)
                for df, h in zip(history_dfs, HISTORIES)
            )
        )
