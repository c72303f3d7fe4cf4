"""Read the raw input tables with their declared schemas."""

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strikemart import schemas
from strikemart.session import estimated_bytes
from strikemart.sources.files import Location
from strikemart.sources.landing import DaySizes, LandingZone

INPUT_SCHEMAS = {
    "option_quotes": schemas.QUOTES,
    "chain_documents": schemas.DOCUMENTS,
    "vendor_bars": schemas.VENDOR_BARS,
    "warrant_positions": schemas.POSITIONS,
    "instruments": schemas.INSTRUMENTS,
    "outside_metrics": schemas.EXTERNAL_METRICS,
    "ingestion_jobs": schemas.LOAD_LOG,
    "market_holidays": schemas.HOLIDAYS,
    "macro_events": schemas.EVENTS,
    "reconciliation_rules": schemas.RECONCILIATION_RULES,
}

_SMALLEST_SPLIT_BYTES = 4 * 2**20
_FILE_EXTENSIONS = (".parquet", ".csv", "")


def read_csv_list(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a manually maintained CSV, failing on a header mismatch or malformed value."""
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        escape='"',
    )


class Inputs:
    """A folder of input tables, each resolved lazily when a job requests it.

    Each table is a file or folder named `<name>.parquet`. If that is missing, reference lists fall
    back to `<name>.csv`, chain documents to a `chain_documents` folder of JSON files, and any other
    table to a Parquet folder `<name>`, such as a mart's own load log. `stored_as` overrides the
    name to look up, for example `warrant_positions="todays_positions"`.
    """

    def __init__(self, spark: SparkSession, folder: str, **stored_as: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._stored_as = stored_as

    def has(self, name: str) -> bool:
        return any(self._place(name, ext).exists() for ext in _FILE_EXTENSIONS)

    def stamp(self, name: str) -> str:
        """Return a fingerprint of a table's file names, sizes and mtimes for change detection."""
        if name == "option_quotes":
            # Quote history is by far the largest input and is read only once, to seed the chain.
            return str(self.has(name))
        if self._landing(name):
            # Always report a change and let `new_documents` detect new files in the landing zone.
            return uuid.uuid4().hex
        locations = [
            loc for ext in _FILE_EXTENSIONS if (loc := self._place(name, ext)).exists()
        ]
        file_metadata = [(loc.path, sorted(loc.file_stamps())) for loc in locations]
        return hashlib.sha256(repr(file_metadata).encode()).hexdigest()

    def read(self, name: str) -> DataFrame:
        schema = INPUT_SCHEMAS[name]
        parquet = self._place(name, ".parquet")
        if not parquet.exists():
            if landing := self._landing(name):
                return landing.read()
            if (csv := self._place(name, ".csv")).exists():
                return read_csv_list(self.spark, csv.path, schema)
            if self._place(name).is_folder():
                parquet = self._place(name)
        return (
            self.spark.read.schema(schema).parquet(parquet.path).select(*schema.names)
        )

    def stream(
        self, name: str, files_per_batch: int | None = None, required: bool = True
    ) -> DataFrame:
        """Read the table as a file stream. If `required` is False, it need not exist yet."""
        reader = self.spark.readStream
        parquet = self._place(name, ".parquet")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if not parquet.exists():
            if landing := self._landing(name):
                return landing.stream(reader)
            if required:
                raise FileNotFoundError(parquet.path)
        # File streams require a folder or a glob, so use a glob for a single or missing file.
        folder, _, file_name = parquet.path.rpartition("/")
        path = parquet.path if parquet.is_folder() else f"{folder}/{{{file_name}}}"
        return reader.schema(INPUT_SCHEMAS[name]).parquet(path)

    def new_documents(self, prev_state: DaySizes) -> tuple[DataFrame, DaySizes]:
        """Return documents and new state, skipping landing zone dates that match `prev_state`."""
        landing = self._landing("chain_documents")
        return landing.read_changed(prev_state) if landing else (self.documents, {})

    def _place(self, name: str, extension: str = "") -> Location:
        return self.folder / f"{self._stored_as.get(name, name)}{extension}"

    def _landing(self, name: str) -> LandingZone | None:
        is_json = (
            name == "chain_documents" and not self._place(name, ".parquet").exists()
        )
        return (
            LandingZone(self._place(name))
            if is_json and self._place(name).is_folder()
            else None
        )

    @cached_property
    def quotes(self) -> DataFrame:
        return self.read("option_quotes")

    @cached_property
    def documents(self) -> DataFrame:
        """Chain documents. Parsing is slow, so small inputs are repartitioned across all cores."""
        documents_df = self.read("chain_documents")
        parallelism = self.spark.sparkContext.defaultParallelism
        if estimated_bytes(documents_df) < parallelism * _SMALLEST_SPLIT_BYTES:
            return documents_df.repartition(parallelism, "doc_id")
        return documents_df

    @cached_property
    def vendor_bars(self) -> DataFrame:
        return self.read("vendor_bars")

    @cached_property
    def positions(self) -> DataFrame:
        return self.read("warrant_positions")

    @cached_property
    def instruments(self) -> DataFrame:
        return self.read("instruments")

    @cached_property
    def outside_metrics(self) -> DataFrame:
        return self.read("outside_metrics")

    @cached_property
    def load_log(self) -> DataFrame:
        return self.read("ingestion_jobs")

    @cached_property
    def holidays(self) -> DataFrame:
        return self.read("market_holidays")

    @cached_property
    def events(self) -> DataFrame:
        return self.read("macro_events")

    @cached_property
    def reconciliation_rules(self) -> DataFrame:
        return self.read("reconciliation_rules")
