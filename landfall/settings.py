"""Input and output path configuration for a lake build."""

from configparser import ConfigParser
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from landfall.sources import schemas
from landfall.sources.readers import read_source
from landfall.sources.schemas import Source


@dataclass(frozen=True)
class Settings:
    """Paths for one lake. Each may be local or on any Hadoop file system, such as ``s3a://``.

    An input is a file, a directory or a glob. ``labels``, the code dictionary, is optional.
    Set ``multi_line`` if quoted values in the CSV inputs may contain line breaks.
    """

    airports: str
    countries: str
    regions: str
    demographics: str
    arrivals: str
    output: str
    labels: str | None = None
    multi_line: bool = False

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Read the ``[lake]`` section of an INI file whose keys are this class's fields."""
        parser = ConfigParser(interpolation=None)
        with open(path, encoding="utf-8") as file:
            parser.read_file(file)
        section = parser["lake"]
        return cls(**{**section, "multi_line": section.getboolean("multi_line", False)})

    @classmethod
    def for_raw_folder(cls, data_dir: str, output: str) -> Self:
        """Create settings for a directory containing the five inputs as ``<source>.parquet``."""
        return cls(
            airports=schemas.AIRPORTS_RAW.path_in(data_dir),
            countries=schemas.COUNTRIES_RAW.path_in(data_dir),
            regions=schemas.REGIONS_RAW.path_in(data_dir),
            demographics=schemas.DEMOGRAPHICS_RAW.path_in(data_dir),
            arrivals=schemas.ARRIVALS_RAW.path_in(data_dir),
            output=output,
        )

    def read(
        self, spark: SparkSession, source: Source, quarantine: str | None = None
    ) -> DataFrame:
        """Read one of the five inputs, writing any malformed lines to ``quarantine``."""
        path = getattr(self, source.name.removesuffix("_raw"))
        return read_source(
            spark, replace(source, multi_line=self.multi_line), path, quarantine
        )
