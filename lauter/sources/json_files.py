"""Strict reader for externally written JSON files: parses the entire file or fails.

Spark's JSON reader silently ignores anything after the first value in a line or file, so the text
is first validated to contain only complete values.
"""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from lauter.errors import CorruptSnapshotError
from lauter.functions.json_text import (
    STRICT_JSON_OPTIONS,
    count_objects,
    get_depth_deltas,
)
from lauter.sources.scratch import materialize
from lauter.sources.tables import read_json

_PADDING = "\N{ZERO WIDTH NO-BREAK SPACE} \t\r\n"


def read_json_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file's records, adding ``page`` and ``position`` columns that sort in file order.

    Either each line is blank, an object or an array of objects, or the whole file is one of those.
    An array can only be parsed by a single task, so it is materialized once for parallel reads.
    """
    lines = spark.read.text(path)
    corrupt_error = CorruptSnapshotError(f"{path} is not whole JSON")
    line_counts = _count_arrays_and_malformed(lines)
    is_multiline = line_counts.broken > 0
    if is_multiline and not _is_single_json_container(lines):
        raise corrupt_error
    records = read_json(
        spark, path, schema, multiLine=is_multiline, **STRICT_JSON_OPTIONS
    ).withColumns(
        {
            "page": col("_metadata.file_block_start"),
            "position": monotonically_increasing_id(),
        }
    )
    try:
        return materialize(records) if is_multiline or line_counts.arrays else records
    except (Py4JJavaError, PySparkException) as error:
        if "MALFORMED_RECORD_IN_PARSING" in str(error):
            raise corrupt_error from error
        raise


def _is_single_json_container(lines: DataFrame) -> bool:
    """Return whether the file is a single top-level array or object with balanced brackets.

    Nesting depth is computed relative to the start of each file split, and the driver combines one
    summary row per split. Validating the content between the brackets is left to the parser.
    """
    depth_deltas = lines.select(
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        get_depth_deltas(btrim("value", lit(_PADDING))).alias("steps"),
    ).select("split", "line", posexplode("steps").alias("at", "step"))
    split_window = Window.partitionBy("split").orderBy("line", "at")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    split_stats = (
        depth_deltas.withColumn("depth", F.sum("step").over(running_window))
        .groupBy("split", "depth")
        .agg(count("*").alias("times"), F.sum("step").alias("change"))
        .groupBy("split")
        .agg(F.min("depth"), min_by("times", "depth"), F.sum("change"))
    )
    depth = zero_depth_count = 0
    for _, min_depth, min_depth_count, net_delta in sorted(split_stats.collect()):
        if depth + min_depth < 0:
            return False
        if depth + min_depth == 0:
            zero_depth_count += min_depth_count
        depth += net_delta
    return depth == 0 and zero_depth_count == 1


def _count_arrays_and_malformed(lines: DataFrame) -> Row:
    """Count the lines that are multi-object arrays (``arrays``) or malformed (``broken``)."""
    text = btrim("value", lit(_PADDING))
    is_object_or_blank = count_objects(concat(lit("["), text, lit("]"))) <= 1
    size = when(text.startswith("["), count_objects(text)).when(is_object_or_blank, 1)
    array_count = count_if(col("size") > 1)
    malformed_count = count_if(isnull("size"))
    sizes = lines.select(size.alias("size"))
    return sizes.agg(
        array_count.alias("arrays"), malformed_count.alias("broken")
    ).first()
