"""File formats, with the read and write options needed for lossless round trips."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    source: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str) -> None:
        df.write.save(path, self.source, **self.write_options)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None
    ) -> DataFrame:
        return spark.read.load(path, self.source, schema, **self.read_options)


PARQUET = FileFormat("parquet")

_CSV_DIALECT = {"header": "true", "escape": '"'}

CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        # Multiline CSV files cannot be split across tasks, so keep them small.
        "maxRecordsPerFile": "2000000",
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        # With the default null marker, empty strings would also be read as null.
        "nullValue": uuid.uuid4().hex,
        "positiveInf": "inf",
        "negativeInf": "-inf",
    },
)

JSON_LINES = FileFormat(
    "json",
    write_options={
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        "ignoreNullFields": "false",
        # Replays are rate-limited per file.
        "maxRecordsPerFile": "100000",
    },
)
