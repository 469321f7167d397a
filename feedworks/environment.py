"""The deployment environment in which loads run."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedworks.config.control import FeedConfig
from feedworks.errors import NoFilesError
from feedworks.sources.csv_files import read_csv
from feedworks.sources.database import DatabaseTable
from feedworks.sources.files import FileStore
from feedworks.sources.readers import read_source
from feedworks.warehouse.bronze import BronzeTable
from feedworks.warehouse.layout import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Environment:
    """The tables, control rows, files and databases of one deployment, such as dev or prod.

    ``csv_columns`` are included for every CSV source, filled with null if missing from a header.
    If ``require_sections`` is false, mapping files may omit unused sections.
    ``watermark_types`` maps each source to the type used to compare its string watermark.
    """

    warehouse: Warehouse
    control: DataFrame
    files: FileStore
    databases: Mapping[str, DatabaseTable] = field(default_factory=dict)
    csv_columns: Sequence[str] = ()
    require_sections: bool = True
    watermark_types: Mapping[str, str] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def read(
        self,
        config: FeedConfig,
        *,
        require_files: bool = True,
        rename: Callable[[str], str] = str
    ) -> DataFrame:
        """Read the source data for a control row. ``rename`` is applied to CSV header names.

        If ``require_files`` is false, a CSV source with declared columns may have no files.
        """
        csv_reader = partial(read_csv, expected=self.csv_columns, rename=rename)
        try:
            return read_source(config, self.files, self.databases, csv_reader)
        except NoFilesError as error:
            if require_files or config.kind != "csv" or not self.csv_columns:
                raise
            logger.warning("%s", error)
            return csv_reader(self.files, [])

    def bronze(self, config: FeedConfig) -> BronzeTable:
        """Return a control row's bronze table. Used by both ingestion and standardization."""
        return self.warehouse.bronze(config.source_name, config.target_table)
