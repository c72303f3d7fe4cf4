"""Landing zone for chain documents, with one JSON file per document."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    replace,
    timestamp_micros,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from strikemart import schemas
from strikemart.operators.conform import create_empty_df
from strikemart.sources.files import Location, is_hidden

# Maps each pull date to the summed file counts, byte sizes and modification times of its folders.
DaySizes = Mapping[str, list[float]]

# A re-pull may overwrite a file, so the latest dates are always listed, regardless of size.
OPEN_DAYS = 5

_DOCUMENT_NAME = r"/(?:document=)?([0-9]+)_([0-9]+)(?:\.json|/[^/]+)$"


class LandingZone:
    """Reads document files partitioned as `provider=P/pull_date=D/ticker=T/`.

    The ID and pull time are parsed from names like `<doc_id>_<pull time in epoch micros>.json`.
    Alternatively, all files may be nested in `document=<doc_id>_<pull time>` subfolders. For any
    other file, the ID is a hash of its partition values and name, and the pull time is its mtime.
    """

    def __init__(self, folder: Location):
        self._folder = folder

    def read(self) -> DataFrame:
        """Read all documents. Filter on `pull_date` to prune partitions, `landed_at` to skip files.

        Files are opened only if the query uses `payload`.
        """
        return self._documents(self._files(self._day_folders()))

    def read_changed(self, prev_state: DaySizes) -> tuple[DataFrame, DaySizes]:
        """Return documents for dates that are open or differ from `prev_state`, and the new state.

        Older dates are compared by file system content summary, which detects late-arriving files
        of any age without Spark listing unchanged partitions. On those dates, overwriting a file
        with one of exactly the same size is not detected.
        """
        folders, sizes = self._day_folders(), {}
        for name in folders:
            folder, day = self._folder / name, _parse_partition_date(name)
            folder_stats = (*folder.size(), folder.modified_at())
            sizes[day] = [
                a + b for a, b in zip(sizes.get(day, (0, 0, 0)), folder_stats)
            ]
        state = {
            day: sizes[day]
            for day in sorted(sizes)[:-OPEN_DAYS]
            if prev_state.get(day) == sizes[day]
        }
        files_df = self._files(
            [name for name in folders if _parse_partition_date(name) not in state]
        )
        if files_df is not None:
            # Record only the files Spark listed, which excludes any that still have a hidden name.
            files_by_day = files_df.groupBy(col("pull_date").cast("string"))
            day_stats = files_by_day.agg(count("*"), F.sum("length")).collect()
            state |= {
                day: [*size, sizes[day][-1]] for day, *size in day_stats if day in sizes
            }
        return self._documents(files_df), state

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream incoming documents without partition discovery, as no partitions may exist yet."""
        files_df = reader.text(
            self._folder.path, wholetext=True, recursiveFileLookup=True
        )
        return _as_documents(files_df, _partition_value("pull_date"), col("value"))

    def _day_folders(self) -> list[str]:
        day_paths = self._folder.glob("provider=*/*")
        for key, paths in {
            "provider": self._folder.glob("*"),
            "pull_date": day_paths,
        }.items():
            for path in paths:
                name = path.rpartition("/")[2]
                if not is_hidden(name) and not name.startswith(f"{key}="):
                    raise ValueError(
                        f"{self._folder.path}/{path} is not below a folder {key}=..."
                    )
        return [path for path in day_paths if "/pull_date=" in path]

    def _files(self, folders: Collection[str]) -> DataFrame | None:
        if not folders:
            return None
        reader = self._folder.spark.read.format("binaryFile").option(
            "basePath", self._folder.path
        )
        files_df = reader.load([f"{self._folder.path}/{name}" for name in folders])
        return files_df if "pull_date" in files_df.columns else None

    def _documents(self, files_df: DataFrame | None) -> DataFrame:
        if files_df is None:
            return create_empty_df(self._folder.spark, schemas.DOCUMENTS)
        return _as_documents(files_df, col("pull_date"), col("content").cast("string"))


def _parse_partition_date(folder: str) -> str:
    return folder.rpartition("=")[2]


def _unescape_path_name(escaped: Column) -> Column:
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def _partition_value(key: str) -> Column:
    """Parse a partition value from the path. Type inference would make ticker "007" a number."""
    path = col("_metadata.file_path")
    value = nullif(regexp_extract(path, f".*/{key}=([^/]+)/", 1), lit(""))
    path_error = raise_error(concat(path, lit(f" is not below a folder {key}=...")))
    # The value is escaped twice: once as a folder name and again as part of the URI.
    return coalesce(_unescape_path_name(_unescape_path_name(value)), path_error).alias(
        key
    )


def _as_documents(files_df: DataFrame, pull_date: Column, payload: Column) -> DataFrame:
    documents_df = files_df.select(
        *map(_partition_value, ["provider", "ticker"]),
        pull_date.cast("date").alias("pull_date"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_name").alias("name"),
        col("_metadata.file_modification_time").alias("landed_at"),
        payload.alias("payload"),
    )
    path_hash = xxhash64("provider", col("pull_date").cast("string"), "ticker", "name")
    parsed_id = regexp_extract("path", _DOCUMENT_NAME, 1).try_cast("bigint")
    parsed_micros = regexp_extract("path", _DOCUMENT_NAME, 2).try_cast("bigint")
    return documents_df.withColumns(
        {
            "doc_id": coalesce(parsed_id, path_hash),
            "pull_ts_utc": coalesce(timestamp_micros(parsed_micros), "landed_at"),
        }
    ).select(*schemas.DOCUMENTS.names)
