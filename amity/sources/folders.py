"""Folders of raw text files, read as the line tables that the parsers take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.sources.text import TEXT_SCHEMA


def read_line_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path``: source_file, byte_offset, line, landed_at.

    Lines end at line feeds alone, so a carriage return stays in its line. Large
    files are read in parts; ``byte_offset`` orders the lines of a file by the
    part's first byte, then by the line's place in it. ``landed_at`` is the time
    the file was last changed.
    """
    lines = (spark.read.schema(TEXT_SCHEMA).option("lineSep", "\n").option("recursiveFileLookup", "true")
             .text(path))
    place = F.struct(F.col("_metadata.file_block_start").alias("part_start"),
                     F.monotonically_increasing_id().alias("line_in_part"))
    return lines.select(F.col("_metadata.file_path").alias("source_file"), place.alias("byte_offset"),
                        F.col("value").alias("line"),
                        F.col("_metadata.file_modification_time").alias("landed_at"))
