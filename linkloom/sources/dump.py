"""Scan XML dump files in parallel and restore them from a table of blocks."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    instr,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.sources.scratch import materialize, materialize_with_metrics

# The literal tags that enclose one page of a dump.
START_TAG = "<page>"
END_TAG = "</page>"

BLOCKS_PER_PART = 8192

_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_BYTE_ORDER_MARK_BYTES = 3


def scan_records(
    spark: SparkSession, path: str, start_tag: str = START_TAG, end_tag: str = END_TAG
) -> DataFrame:
    """Return ``(file_path, page_xml)`` for each record, read directly from the files under ``path``.

    A record runs from a start tag to the next end tag. Files are split at end tags, so Spark reads a
    file of any size in parallel and every record lies within exactly one fragment. Only a file's last fragment
    can lack its end tag, which is detectable once all fragments are counted. A first pass counts them, storing
    digests instead of XML; truncated fragments are then excluded from the result by digest.
    """
    fragments = _read_fragments(spark, path, start_tag, end_tag).withColumn(
        "digest", xxhash64("xml", "bytes", "is_record")
    )
    fragment_metadata = materialize(fragments.drop("xml"))
    join_keys = ["file_path", "digest"]
    truncated = _find_truncated_fragments(
        fragment_metadata, fragments.inputFiles(), path, start_tag, end_tag
    )
    truncated, metrics = materialize_with_metrics(
        fragment_metadata.join(truncated, join_keys, "left_semi")
        .groupBy(join_keys)
        .count(),
        most=zeroifnull(F.max("count")),
    )
    candidates = fragments.where("is_record").withColumnRenamed("xml", "page_xml")
    records = (
        candidates.join(truncated, join_keys, "left_anti")
        if metrics["most"]
        else candidates
    )
    if metrics["most"] > 1:
        # The anti join also drops complete records with the same text as the file's truncated one; restore them.
        restored = candidates.join(
            truncated.where(col("count") > 1), join_keys
        ).dropDuplicates(join_keys)
        restored = restored.withColumn("copy", explode(sequence(lit(2), "count")))
        records = records.unionByName(restored.select(records.columns))
    return records.select("file_path", "page_xml")


def parse_records(
    spark: SparkSession, path: str, parse: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Materialize ``file_path`` and the columns from ``parse`` for each record ``scan_records`` would return.

    Parsing happens before fragments are counted, so the dump is read once and only the required columns are written.
    """
    fields = parse(col("xml"))
    fragments = _read_fragments(spark, path, START_TAG, END_TAG)
    parsed = materialize(fragments.withColumns(fields).drop("xml"))
    truncated = _find_truncated_fragments(
        parsed.drop(*fields), fragments.inputFiles(), path, START_TAG, END_TAG
    )
    return (
        parsed.where("is_record")
        .join(materialize(truncated), "piece_id", "left_anti")
        .select("file_path", *fields)
    )


def _read_fragments(
    spark: SparkSession, path: str, start_tag: str, end_tag: str
) -> DataFrame:
    """Split files on ``end_tag`` into fragments, including trailing text, each with its candidate record ``xml``."""
    if not start_tag or not end_tag:
        raise ValueError("record tags must not be empty")
    fragment = col("value")
    start_pos = instr(fragment, start_tag)
    return spark.read.text(path, lineSep=end_tag, recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("piece_id"),
        (octet_length(fragment) + len(end_tag.encode())).alias("bytes"),
        (start_pos > 0).alias("is_record"),
        concat(substr(fragment, start_pos), lit(end_tag)).alias("xml"),
    )


def _find_truncated_fragments(
    fragments: DataFrame, files: list[str], path: str, start_tag: str, end_tag: str
) -> DataFrame:
    """Return each file's last fragment if it starts a record but has no end tag."""
    truncated = _get_last_fragments(fragments).where(
        col("is_record") & ~_ends_with_tag_by_size()
    )
    if any(re.search(_COMPRESSED_FILE_PATTERN, name) for name in files):
        return _confirm_truncation_by_tag_count(truncated, path, start_tag, end_tag)
    return truncated


def _get_last_fragments(fragments: DataFrame) -> DataFrame:
    """Return each file's last fragment, fragment count and total bytes, assuming one end tag per fragment."""
    metadata_cols = [
        name
        for name in fragments.columns
        if name in ("piece_id", "is_record", "digest")
    ]
    return (
        fragments.groupBy("file_path", "file_size", "split_start")
        .agg(
            *(max_by(name, "piece_id").alias(name) for name in metadata_cols),
            count("*").alias("pieces"),
            F.sum("bytes").alias("bytes"),
        )
        .groupBy("file_path", "file_size")
        .agg(
            *(max_by(name, "split_start").alias(name) for name in metadata_cols),
            *(F.sum(name).alias(name) for name in ("pieces", "bytes")),
        )
    )


def _ends_with_tag_by_size() -> Column:
    size_diff = col("file_size") - col("bytes")
    return ~col("file_path").rlike(_COMPRESSED_FILE_PATTERN) & size_diff.isin(
        0, _BYTE_ORDER_MARK_BYTES
    )


def _confirm_truncation_by_tag_count(
    candidates: DataFrame, path: str, start_tag: str, end_tag: str
) -> DataFrame:
    """Drop candidates from compressed files with one end tag per fragment; file size cannot verify these.

    A file is reread only if it ends inside or immediately after a record, which a complete dump never does.
    """
    compressed_path = when(
        col("file_path").rlike(_COMPRESSED_FILE_PATTERN), col("file_path")
    )
    candidates, metrics = materialize_with_metrics(
        candidates, paths=collect_list(compressed_path)
    )
    end_tag_counts = (
        candidates.sparkSession.read.text(
            path, lineSep=start_tag, recursiveFileLookup=True
        )
        .where(col("_metadata.file_path").isin(metrics["paths"]))
        .groupBy("_metadata.file_path")
        .agg(F.sum(regexp_count("value", lit(re.escape(end_tag)))).alias("pieces"))
    )
    return candidates.join(end_tag_counts, ["file_path", "pieces"], "left_anti")


def restore_dump(
    blocks: DataFrame,
    output_dir: str,
    end_tag: str = END_TAG,
    blocks_per_part: int = BLOCKS_PER_PART,
) -> None:
    """Write a table of ``(file_name, block_no, block_text)`` as dump files.

    Large files are split into parts so they can be written in parallel. Each split falls just after an end
    tag, outside any record, so the parts contain exactly the same records as the original file.
    """
    block_text = col("block_text")
    block_no = col("block_no")
    blocks = blocks.withColumn("stretch", expr(f"block_no div {blocks_per_part}"))
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_points = materialize(
        blocks.groupBy("file_name", "stretch")
        .agg(F.min(when(block_text.contains(end_tag), block_no)).alias("cut"))
        .withColumn("earlier_cut", F.max("cut").over(preceding_window))
    )

    def make_segment(part_col: str, content: Column) -> Column:
        return struct(col(part_col).alias("part"), content.alias("content"))

    head = concat(substring_index(block_text, end_tag, 1), lit(end_tag))
    tail = substr(block_text, length(head) + 1)
    segments = (
        when(
            block_no == col("cut"),
            array(make_segment("earlier_cut", head), make_segment("cut", tail)),
        )
        .when(block_no > col("cut"), array(make_segment("cut", block_text)))
        .otherwise(array(make_segment("earlier_cut", block_text)))
    )
    (
        blocks.join(split_points, ["file_name", "stretch"])
        .select(_file_key().alias("file"), "block_no", inline(segments))
        .repartition("file", "part")
        .sortWithinPartitions("file", "part", "block_no")
        .drop("block_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file", "part")
        .text(output_dir)
    )


def with_original_file_names(records: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replace ``file_path`` in records from a restored dump with the ``file_name`` of their source blocks."""
    file_names = materialize(
        blocks.select("file_name").distinct().withColumn("file", _file_key())
    )
    keyed_records = records.withColumn(
        "file", regexp_extract("file_path", "/file=([0-9a-f]+)/part=", 1)
    )
    return file_names.join(keyed_records, "file").drop("file", "file_path")


def _file_key() -> Column:
    """Hash ``file_name``, which may contain any characters, into a path-safe partition value."""
    return sha2("file_name", 256)
