"""Parse CSV files that are too large for one task, using the lines read by Spark's text source.

A line break can occur inside a quoted field, so a block's initial quote state depends on earlier blocks.
Each block is summarized for both initial states, and a window over the file's summaries resolves the
actual one. Leading text that continues an earlier block's last record is then moved to that block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from tallydock.functions import csv_text
from tallydock.functions.names import sql_text
from tallydock.operators.scaling import LookupTable
from tallydock.sources.csv_files import ReadOptions
from tallydock.workspace import materialize

_TYPICAL_LINE_BYTES = 256
_BLOCK_KEY = ["file_path", "block"]


def group_lines_into_blocks(
    lines: DataFrame, options: ReadOptions, num_partitions: int
) -> DataFrame:
    """Concatenate consecutive LF-delimited lines into the ``text`` of each ``block``. Blocks sort in file order.

    ``lines`` has the file's ``path`` and ``size_bytes``, the starting byte offset of its ``split``, and ``value``.
    The blocks are distributed across ``num_partitions`` partitions.
    """
    lines_per_block = max(1, options.chunk_bytes // _TYPICAL_LINE_BYTES)
    numbered = lines.withColumn("line", monotonically_increasing_id())
    text_sql = r"array_join(sort_array(collect_list(struct(line, value))).value, '\n') || '\n' AS text"
    block = expr(f"struct(split, line DIV {lines_per_block} AS run) AS block")
    partitioned = numbered.select("*", block).repartition(
        num_partitions, "path", "block"
    )
    return partitioned.groupBy("path", "block", "size_bytes").agg(expr(text_sql))


def extract_file_boundaries(blocks: DataFrame) -> DataFrame:
    """Return ``first_line``, ``ends_with_break``, ``last_block`` and ``gained_break`` for each file.

    The reader strips any byte order mark, and a line feed was appended to every line. Both changes are
    detected from the file size. ``gained_break`` is true if the final line feed was not in the source file.
    """
    block_stats = blocks.selectExpr(
        *_BLOCK_KEY,
        "size_bytes",
        "octet_length(text) AS bytes",
        f"{csv_text.first_line_sql('text')} AS line",
        r"endswith(text, '\r\n') AS ends_with_return",
    )
    file_stats = block_stats.groupBy("file_path", "size_bytes").agg(
        F.sum("bytes").alias("bytes"),
        min_by("line", "block").alias("line"),
        max_by("ends_with_return", "block").alias("ends_with_return"),
        F.max("block").alias("last_block"),
    )
    bom_sql = f"IF(bytes < size_bytes, '{csv_text.BYTE_ORDER_MARK}', '')"
    line_sql = "IF(gained_break AND octet_length(line) = bytes, left(line, length(line) - 1), line)"
    return file_stats.withColumn(
        "gained_break", expr("bytes - size_bytes IN (1, -2)")
    ).selectExpr(
        "file_path",
        f"{bom_sql} || {line_sql} AS first_line",
        "ends_with_return OR NOT gained_break AS ends_with_break",
        "last_block",
        "gained_break",
    )


def split_at_record_boundaries(blocks: DataFrame, options: ReadOptions) -> DataFrame:
    """Align blocks to record boundaries, as input for :func:`~tallydock.sources.csv_files.to_chunks`.

    An unterminated quote extends to the end of its file. If that text exceeds ``options.record_bytes``,
    it may not fit in a single value, so it is split into several records.
    """
    delimiter = csv_text.detect_delimiter_sql("first_line", options.delimiters)
    files = extract_file_boundaries(blocks).selectExpr(
        "file_path", "last_block", "gained_break", f"{delimiter} AS delimiter"
    )
    length_sql = "octet_length(text) - int(gained_break AND block = last_block)"
    text_sql = f"make_valid_utf8(string(substr(binary(text), 1, {length_sql}))) AS text"
    texts = (
        LookupTable(files, ["file_path"])
        .attach(blocks, "inner")
        .selectExpr(*_BLOCK_KEY, "delimiter", text_sql)
    )

    summaries = materialize(
        _with_record_numbers(
            _with_quote_state(_summarize_blocks(texts)), options.record_bytes
        )
    )
    continuation_text = expr(
        "array_join(sort_array(collect_list(struct(block, rest))).rest, '') AS rest_of_last"
    )
    continuations = (
        LookupTable(
            summaries.filter("hands_back").select(*_BLOCK_KEY, "owner", "rest_length"),
            _BLOCK_KEY,
        )
        .attach(texts, "inner")
        .withColumn("rest", expr("left(text, rest_length)"))
        .groupBy("file_path", "owner")
        .agg(continuation_text)
        .withColumnRenamed("owner", "block")
    )
    boundaries = summaries.join(continuations, _BLOCK_KEY, "left").selectExpr(
        *_BLOCK_KEY,
        "starts_file",
        "first_record_no",
        "records",
        """IF(enters_in_quotes AND NOT hands_back, '"', '') AS opening""",
        "IF(hands_back, rest_length, 0) AS skipped",
        "coalesce(rest_of_last, '') AS rest_of_last",
    )
    aligned = LookupTable(boundaries, _BLOCK_KEY).attach(texts, "inner")
    aligned = aligned.withColumn(
        "text", expr("opening || substr(text, skipped + 1) || rest_of_last")
    )
    first_records = aligned.filter("first_record_no = 0 AND records > 0").selectExpr(
        "file_path", f"{csv_text.first_record_sql('text', 'delimiter')} AS beginning"
    )
    columns = (
        "file_path",
        "starts_file",
        "first_record_no",
        "delimiter",
        "beginning",
        "text",
    )
    return LookupTable(first_records, ["file_path"]).attach(aligned).select(*columns)


def _summarize_blocks(texts: DataFrame) -> DataFrame:
    """Summarize each block for both initial states: outside and inside quotes.

    ``records_from_*`` counts the records that start in the block, and ``open_from_*`` is true if it ends
    inside quotes. If it starts inside quotes, its first ``rest_length`` characters continue an earlier
    block's record, including the line terminator.
    """
    record_pattern = f"{csv_text.record_pattern_sql('delimiter')} || {sql_text(csv_text.LINE_PATTERN)}"
    blocks = texts.selectExpr(
        "*",
        f"""length(regexp_extract('"' || text, {record_pattern}, 0)) - 1 AS rest_length""",
    )
    for quote_state, prefix in (("outside", ""), ("inside", '"')):
        # Append a sentinel line, which parses as a separate record unless a quote is still open.
        records_sql = csv_text.split_records_sql(
            rf"{sql_text(prefix)} || text || '\nx'", "delimiter"
        )
        is_open = "element_at(probed, -1) != 'x'"
        blocks = blocks.selectExpr("*", f"{records_sql} AS probed").selectExpr(
            "* EXCEPT (probed)",
            f"{is_open} AS open_from_{quote_state}",
            f"size(probed) - IF({is_open}, 0, 1) - {len(prefix)} AS records_from_{quote_state}",
        )
    return blocks.drop("text", "delimiter")


def _with_quote_state(blocks: DataFrame) -> DataFrame:
    """Add ``enters_in_quotes``, which is true for blocks that start inside a quoted field.

    Each block preserves the quote state, toggles it, or resets it to a fixed value. The state at any
    point therefore follows from the last reset and the parity of the toggles since then.
    """
    toggle_count = expr("count_if(open_from_outside AND NOT open_from_inside)").over(
        _preceding_blocks_window()
    )
    reset_state = expr(
        "IF(open_from_outside = open_from_inside, open_from_outside != flipped, NULL)"
    )
    return (
        blocks.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn(
            "last_reset",
            last(reset_state, ignorenulls=True).over(_preceding_blocks_window()),
        )
        .withColumn("enters_in_quotes", expr("coalesce(last_reset, false) != flipped"))
    )


def _with_record_numbers(blocks: DataFrame, max_record_bytes: int) -> DataFrame:
    """Add each block's record count (``records``), ``first_record_no`` and ``starts_file``.

    ``hands_back`` marks blocks whose leading partial record moves to ``owner``, the block where it started.
    """
    num_started = expr(
        "IF(enters_in_quotes, records_from_inside, records_from_outside)"
    )
    owner = last(when(num_started > 0, col("block")), ignorenulls=True).over(
        _preceding_blocks_window()
    )
    tail_length = expr("sum(IF(enters_in_quotes, rest_length, 0))").over(
        Window.partitionBy("file_path", "owner")
    )
    return (
        blocks.withColumn("owner", owner)
        .withColumn(
            "hands_back", col("enters_in_quotes") & (tail_length <= max_record_bytes)
        )
        .withColumn(
            "records", num_started + expr("int(enters_in_quotes AND NOT hands_back)")
        )
        .withColumn(
            "first_record_no",
            zeroifnull(F.sum("records").over(_preceding_blocks_window())),
        )
        .withColumn("starts_file", count("*").over(_preceding_blocks_window()) == 0)
    )


def _preceding_blocks_window() -> WindowSpec:
    return (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
