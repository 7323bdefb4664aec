"""Access to the landing zone, where source files arrive for ingestion."""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger import schemas, storage
from airledger.errors import MissingSourceError, UnreadableSourceError
from airledger.session import create_literal_df, overridden
from airledger.sources import archives, listing, seeds, weather
from airledger.sources.csv_files import read_extracts, read_lookup, write_csv
from airledger.task_storage import is_task_accessible

ARCHIVES = "flights"
WEATHER = "weather"
WEATHER_DELIVERIES = "weather_deliveries.parquet"
EXTRACTS = "extracts"
HUB_LIST = "hub_list.csv"
CARRIER_NAMES = "carrier_names.csv"

FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LANDED_FILE_SCHEMA = f"{listing.LISTING_SCHEMA}, content binary"


@dataclass(frozen=True)
class Landing:
    """A landing directory on any file system that Spark can read, with the following layout.

    flights/                      monthly archives, at any depth
    weather/                      yearly weather files, at any depth
    weather_deliveries.parquet    optional: `path` and `landed_at` of the weather files
    extracts/                     plain CSV flight extracts
    hub_list.csv                  airports for which weather is tracked
    carrier_names.csv             carrier lookup table

    Returned paths are relative to `flights/` and `weather/`. Following Spark's convention, names
    that start with a dot or an underscore are treated as in-progress uploads and ignored.

    On a shared disk, HDFS, S3 or GCS, tasks list directories and stream archives directly, using
    credentials from their environment. On other storage, or with `through_spark`, Spark does both
    using the session's credentials. This requires memory for several archives of up to 2 GiB each.
    """

    spark: SparkSession
    root: str
    through_spark: bool = False

    def prepare(self) -> None:
        """Create the directories and seed any missing lookup tables with the US defaults."""
        for subpath in (ARCHIVES, WEATHER, EXTRACTS):
            storage.make_folder(self.spark, self.path(subpath))
        for subpath, build_seed in {
            HUB_LIST: seeds.hub_list,
            CARRIER_NAMES: seeds.carrier_names,
        }.items():
            if not self._has(subpath):
                write_csv(build_seed(self.spark).coalesce(1), self.path(subpath))

    def archives(self, year: int | None = None) -> DataFrame:
        """Return the flight files, optionally filtered by the year in the file name."""
        names = "*" if year is None else f"{archives.NAME_PREFIX}{year}_*.zip"
        if self._is_direct() and self._has(ARCHIVES):
            return listing.repartition_by_size(self._list(ARCHIVES, names))
        return self.as_archives(self.files(ARCHIVES, names))

    def as_archives(self, files: DataFrame) -> DataFrame:
        """Drop `content` from flight files if tasks read them directly, otherwise drop `address`."""
        return files.drop("content" if self._is_direct() else "address")

    def weather_files(self, year: int | None = None) -> DataFrame:
        """Return `path`, `landed_at` and `body` for all weather files, or those named for `year`."""
        names = "*" if year is None else weather.file_name(year)
        return self.as_weather_files(self.files(WEATHER, names))

    def has_weather(self, year: int) -> bool:
        """Return whether a weather file named for `year` exists, without checking its content."""
        list_files = self._list if self._is_direct() else self.files
        return not list_files(WEATHER, weather.file_name(year)).isEmpty()

    def as_weather_files(self, files: DataFrame) -> DataFrame:
        """Decode weather files and resolve their `landed_at` timestamps.

        The timestamp determines the latest revision of each day. Copying a file resets its
        modification time, so the delivery log takes precedence for the files it lists.
        """
        if self._has(WEATHER_DELIVERIES):
            log_df = self.spark.read.schema(schemas.DELIVERIES).parquet(
                self.path(WEATHER_DELIVERIES)
            )
            latest_deliveries = log_df.groupBy("path").agg(
                F.max("landed_at").alias("logged_at")
            )
            files = files.join(latest_deliveries, "path", "left").withColumn(
                "landed_at", F.coalesce("logged_at", "landed_at")
            )
        return files.selectExpr("path", "landed_at", "string(content) AS body")

    def extracts(self) -> DataFrame:
        """Read the records from all extracts. Raises if there are no files or any is invalid."""
        folder = self._required(EXTRACTS)
        if empty_file := self.empty_files(EXTRACTS).agg(F.min("path")).first()[0]:
            raise UnreadableSourceError(f"{folder}/{empty_file} is empty")
        return read_extracts(self.spark, folder)

    def hub_list(self) -> DataFrame:
        return read_lookup(self.spark, self._required(HUB_LIST), schemas.HUB_LIST)

    def carrier_names(self) -> DataFrame:
        return read_lookup(
            self.spark, self._required(CARRIER_NAMES), schemas.CARRIER_NAMES
        )

    def path(self, subpath: str) -> str:
        return f"{self.root.rstrip('/')}/{subpath}"

    def files(self, subpath: str, names: str = "*") -> DataFrame:
        """Return each file's `path`, `name`, `landed_at`, `size_bytes`, `address` and `content`.

        Files matching the glob `names` are listed eagerly. Bytes are read only if `content` is
        used, and a filter on `name` is pushed down to skip reading the other files.
        """
        if not self._has(subpath):
            return create_literal_df(self.spark, [], _LANDED_FILE_SCHEMA)
        scan_df = self._relative(self._scan(subpath, names), subpath)
        empty_files, empty_count = storage.checkpoint_counting(
            self.empty_files(subpath, names)
        )
        return scan_df.unionByName(empty_files) if empty_count else scan_df

    def empty_files(self, subpath: str, names: str = "*") -> DataFrame:
        """Return the zero-byte subset of `files`. Spark's sources skip these failed deliveries."""
        if self._is_direct():
            empty_files = self._list(subpath, names).filter("size_bytes = 0")
        else:
            empty_files = listing.list_skipped_empty_files(
                self._scan(subpath, names), self._full_path(subpath)
            )
        return empty_files.withColumn("content", F.lit(b""))

    def stream_files(
        self, subpath: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Return a streaming DataFrame of incoming files, with the same columns as `files`."""
        folder = self.path(subpath)
        files = watch_folder(
            self.spark, folder, _BINARY_FILE_SCHEMA, files_per_batch, "binaryFile"
        )
        return self._relative(files, subpath)

    def _has(self, subpath: str) -> bool:
        return storage.exists(self.spark, self.path(subpath))

    def _required(self, subpath: str) -> str:
        if not self._has(subpath):
            raise MissingSourceError(f"{self.path(subpath)} has not landed")
        return self.path(subpath)

    def _full_path(self, subpath: str) -> str:
        return storage.qualify_path(self.spark, self.path(subpath))

    def _is_direct(self) -> bool:
        return is_task_accessible(self._full_path("")) and not self.through_spark

    def _list(self, subpath: str, names: str) -> DataFrame:
        return listing.list_files(self.spark, self._full_path(subpath), names)

    def _scan(self, subpath: str, names: str) -> DataFrame:
        reader = self.spark.read.format("binaryFile")
        with limit_listing_parallelism(self.spark):
            return reader.load(
                self.path(subpath), recursiveFileLookup=True, pathGlobFilter=names
            )

    def _relative(self, scan_df: DataFrame, subpath: str) -> DataFrame:
        return scan_df.selectExpr(
            f"substr(path, {len(self._full_path(subpath)) + 2}) AS path",
            "_metadata.file_name AS name",
            "modificationTime AS landed_at",
            "length AS size_bytes",
            "path AS address",
            "content",
        )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per directory.

    Each delivery usually has its own directory, so task overhead would exceed the listing cost.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    return overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream rows from the files arriving under `folder`, regardless of modification time."""
    storage.make_folder(spark, folder)
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    ).load(folder)
