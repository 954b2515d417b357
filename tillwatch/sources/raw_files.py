"""Readers for input tables delivered as CSV or JSON files rather than Parquet.

Each function takes ``spark.read`` and a file or directory; the JSON array reader also accepts
``spark.readStream``. Large files are read in parallel wherever their format is splittable.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    sort_array,
    struct,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.streaming import DataStreamReader

from tillwatch.operators.lookups import Lookup
from tillwatch.schemas import FILE_FIELDS, TRANSACTION_SCHEMA
from tillwatch.scratch import materialize
from tillwatch.sources.formats import CSV

Reader = DataFrameReader | DataStreamReader

_RECORDS_PER_CHUNK = 10_000


def read_history_csv(reader: DataFrameReader, location: str) -> DataFrame:
    """Read and cast the transaction columns in the header. A malformed record fails the job."""
    lines_df = reader.text(location)
    reader = reader.options(**CSV.read_options)
    if lines_df.rdd.getNumPartitions() > 2 * len(lines_df.inputFiles()):
        # A file is splittable unless a quoted field spans lines, which leaves unbalanced quotes.
        quote_count = length("value") - length(replace("value", lit('"')))
        reader = reader.option(
            "multiLine", lines_df.filter(quote_count % 2 == 1).count() > 0
        )
    types = {FILE_FIELDS[field.name]: field.dataType for field in TRANSACTION_SCHEMA}
    # Many tools write integer columns that contain nulls as floats, such as "3.0".
    widened_types = {
        name: DoubleType()
        for name, data_type in types.items()
        if data_type == IntegerType()
    }
    header = reader.csv(location).columns
    fields = [
        StructField(name, (types | widened_types).get(name, StringType()))
        for name in header
    ]
    records_df = reader.csv(location, StructType(fields), enforceSchema=False)
    present_fields = {
        name: field for name, field in FILE_FIELDS.items() if field in header
    }
    return records_df.select(
        *(col(f).cast(types[f]).alias(name) for name, f in present_fields.items())
    )


def read_export_lines(reader: DataFrameReader, location: str | list[str]) -> DataFrame:
    """Read text files of any size, numbering lines from 1 within each file.

    Each file block is read in order, so line numbers can be derived from per-block line counts.
    """
    block = struct(
        _file_name(), _landed_at(), col("_metadata.file_block_start").alias("start")
    )
    lines_df = materialize(
        reader.text(location, lineSep="\n").select(
            block.alias("block"),
            monotonically_increasing_id().alias("read_no"),
            col("value").alias("line_text"),
        )
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("block.file_name").orderBy("block.start")
    )
    offsets_df = (
        lines_df.groupBy("block")
        .agg(count("*").alias("lines"), F.max("read_no").alias("last_read_no"))
        .select("block", (last_line_no - col("last_read_no")).alias("shift"))
    )
    line_no = (col("read_no") + col("shift")).alias("line_no")
    joined_df = Lookup(offsets_df, "block").join(lines_df)
    return joined_df.select("block.file_name", "block.landed_at", line_no, "line_text")


def read_json_arrays(reader: Reader, location: str) -> DataFrame:
    """Read each replay file as a single row containing its full text."""
    files_df = reader.text(location, wholetext=True)
    return files_df.select(_file_name(), _landed_at(), col("value").alias("file_text"))


def read_json_lines(reader: DataFrameReader, location: str | list[str]) -> DataFrame:
    """Read JSON Lines files into the same schema as :func:`read_json_arrays`.

    Each 10,000-line chunk is treated as a file; ``NAME#20001`` starts at line 20001 of ``NAME``.
    """
    chunk_start = col("line_no") - (col("line_no") - 1) % _RECORDS_PER_CHUNK
    chunk_name = concat_ws("#", "file_name", nullif(chunk_start, lit(1))).alias(
        "file_name"
    )
    records = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    json_array = concat(lit("["), array_join(records, ","), lit("]")).alias("file_text")
    return (
        read_export_lines(reader, location)
        .groupBy(chunk_name, "landed_at")
        .agg(json_array)
    )


def _file_name() -> Column:
    return col("_metadata.file_path").alias("file_name")


def _landed_at() -> Column:
    return (
        col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at")
    )
