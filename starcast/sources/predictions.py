"""Read and write the CSV output of predicted star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.errors import IncompleteOutputError
from starcast.functions.scalars import parse_decimal
from starcast.schema import PAIR_KEYS
from starcast.sources import storage

# The header has a space after each comma. Data lines have none.
HEADER_LINE = "user_id, business_id, prediction"

# Write ids verbatim. The CSV writer requires quote, escape and comment characters,
# so each is set to a carriage return, which never appears in an id.
_RAW_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "quote": "\r",
    "escape": "\r",
    "comment": "\r",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


def check_output_path(
    spark: SparkSession, path: str, single_file: bool = False
) -> None:
    """Raise if writing to `path` would overwrite anything other than previous predictions."""
    if single_file and storage.is_directory(spark, path):
        raise IsADirectoryError(f"cannot write a single file over the folder {path}")
    unexpected = [
        name
        for name in storage.list_names(spark, path)
        if name[0] not in "_." and not _is_part_file(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not a predictions folder: it holds {unexpected[0]}"
        )


def write_predictions(
    predictions: DataFrame, path: str, single_file: bool = False
) -> None:
    """Overwrite `path` with a directory of CSV part files, each starting with HEADER_LINE.

    With `single_file`, write one file instead. This uses a single task, so it only suits small outputs.
    """
    spark = predictions.sparkSession
    check_output_path(spark, path, single_file)
    output_df = predictions.select(*PAIR_KEYS, "prediction").toDF(
        *HEADER_LINE.split(",")
    )
    if not single_file:
        output_df.write.options(**_RAW_CSV_OPTIONS).csv(path, mode="overwrite")
        return
    with storage.ScratchDirectory(spark, path) as staging_dir:
        output_df.repartition(1).write.options(**_RAW_CSV_OPTIONS).csv(
            staging_dir, mode="append"
        )
        (part_file,) = filter(_is_part_file, storage.list_names(spark, staging_dir))
        storage.commit_file(spark, f"{staging_dir}/{part_file}", path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the output at `path` is complete. Single files are committed atomically."""
    return storage.exists(
        spark, f"{path}/_SUCCESS" if storage.is_directory(spark, path) else path
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a completed output, one row per data line. Unparseable predictions become null."""
    if not is_complete(spark, path):
        raise IncompleteOutputError(f"{path} holds no finished predictions")
    fields = (
        spark.read.text(path)
        .filter(~F.col("value").isin(HEADER_LINE, ""))
        .select(F.split("value", ",").alias("f"))
    )
    return fields.select(
        F.get("f", 0).alias("user_id"),
        F.get("f", 1).alias("business_id"),
        parse_decimal(F.get("f", 2)).alias("prediction"),
    )


def _is_part_file(name: str) -> bool:
    return name.startswith("part-") and name.endswith(".csv")
