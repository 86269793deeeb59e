"""Publish a dataset as numbered, immutable versions.

Each version is written to its own directory and committed by writing its manifest last.
An interrupted run therefore leaves the previous version intact, and nothing is ever overwritten or deleted.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyweir.operators.reshaping import create_local_df
from tallyweir.sources import files
from tallyweir.sources.csv_files import COMMA_CSV, CsvFormat, read_csv
from tallyweir.sources.tables import SCHEMAS

_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})")


@dataclass(frozen=True)
class DatasetInfo:
    """Descriptive metadata stored in a dataset's manifest."""

    title: str
    id: str
    licence: str
    keywords: Sequence[str]
    place: str
    frequency: str


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed dataset and the path of the new version, which is ``None`` if no write was needed."""

    rows: DataFrame
    published: str | None


def build_manifest(
    df: DataFrame,
    info: DatasetInfo,
    period_col: str,
    dialect: CsvFormat,
    stats: tuple | None = None,
) -> dict:
    """Build a manifest with ``info``, the row count, column types, CSV dialect, and min and max of ``period_col``.

    If the row count, min and max are already known, pass them as ``stats`` to avoid a scan.
    """
    n_rows, *bounds = (
        stats or df.agg(count("*"), F.min(period_col), F.max(period_col)).first()
    )
    first, last = ("unknown" if bound is None else str(bound) for bound in bounds)
    return {
        "title": info.title,
        "id": info.id,
        "licence": info.licence,
        "keywords": list(info.keywords),
        "place": info.place,
        "frequency": info.frequency,
        "coverage": {"column": period_col, "first": first, "last": last},
        "rows": n_rows,
        "columns": dict(df.dtypes),
        "csv": asdict(dialect),
    }


class VersionStore:
    """Manages the versions under a root directory. Concurrent writers are not supported.

    After its first commit, a writer only checks whether a newer version follows its own instead of listing the
    directory, so streaming micro-batches don't slow down as versions accumulate.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root.rstrip("/")
        self._committed: str | None = None

    def _recent_names(self) -> list[str]:
        """Return sorted version names, including at least the latest committed version and all later ones."""
        if self._committed and not files.exists(
            self._spark, self.folder(_next_version_name([self._committed]))
        ):
            return [self._committed]
        return [
            name
            for name in files.children(self._spark, self._root)
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]

    def folder(self, name: str) -> str:
        """Return the directory of a version."""
        return f"{self._root}/{name}"

    def _manifest_path(self, name: str) -> str:
        return f"{self.folder(name)}/manifest.json"

    def latest(self) -> str | None:
        """Return the name of the latest committed version, if any."""
        for name in reversed(self._recent_names()):
            if files.exists(self._spark, self._manifest_path(name)):
                return name
        return None

    def current(self, part: str, initial: str | None = None) -> str | None:
        """Return the path of ``part`` in the latest version. With no version, fall back to ``initial`` if it exists."""
        if name := self.latest():
            return f"{self.folder(name)}/{part}"
        return initial if initial and files.exists(self._spark, initial) else None

    def next(self) -> str:
        """Return the next version name, skipping any versions left uncommitted by failed runs."""
        return _next_version_name(self._recent_names())

    def latest_manifest(self) -> dict:
        """Return the manifest of the latest version, or an empty dict if there is none."""
        name = self.latest()
        return files.read_json(self._spark, self._manifest_path(name)) if name else {}

    def commit(self, name: str, manifest: dict) -> None:
        """Commit a version by writing its manifest."""
        files.write_json(self._spark, self._manifest_path(name), manifest)
        self._committed = name


@dataclass(frozen=True)
class PublishedCsv:
    """The CSV files of a declared ``table``, from a specific version or the latest one under a dataset's root.

    Falls back to ``initial_csv`` if no version exists yet. ``dialect`` applies unless a manifest specifies one.
    """

    spark: SparkSession
    table: str
    path: str
    initial_csv: str | None = None
    dialect: CsvFormat = COMMA_CSV

    def location(self) -> str | None:
        """Return the current path of the CSV files, if any."""
        if files.exists(self.spark, f"{self.path}/manifest.json"):
            return f"{self.path}/csv"
        return VersionStore(self.spark, self.path).current("csv", self.initial_csv)

    def read(self) -> DataFrame:
        """Read the rows, generating ``row_id`` in file order if it is missing. Fail if any other column is missing."""
        location, dialect = self.location(), self.dialect
        if location is None:
            return create_local_df(self.spark, [], SCHEMAS[self.table])
        if location != self.initial_csv:
            csv_options = files.read_json(
                self.spark, f"{location.removesuffix('/csv')}/manifest.json"
            ).get("csv")
            dialect = CsvFormat(**csv_options) if csv_options else dialect
        return read_csv(
            self.spark, location, SCHEMAS[self.table], dialect, position="row_id"
        )


def _next_version_name(names: Sequence[str]) -> str:
    version_numbers = [
        int(_VERSION_NAME_PATTERN.fullmatch(name).group(1)) for name in names
    ]
    return f"v{max(version_numbers, default=0) + 1:08d}"
