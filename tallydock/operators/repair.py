"""Recover misnamed columns and ragged records by how their values resemble the loaded data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from tallydock.functions.names import quoted, sql_array, sql_text
from tallydock.operators.csv_scan import as_columns
from tallydock.operators.headers import classify_headers, invalid_names_sql
from tallydock.operators.profiling import value_counts
from tallydock.operators.scaling import LookupTable, ensure_parallelism
from tallydock.operators.validation import REASONS, FieldBinding, reasons_sql
from tallydock.sources.csv_files import parse_records
from tallydock.tables import TableSpec
from tallydock.workspace import materialize

# The shape of "TYR-28749" is "A-99999": its digits, and its runs of capital and of other letters.
_SHAPE_SQL = r"""regexp_replace(regexp_replace(regexp_replace(
    value, '[0-8]', '9'), r'\p{Lu}+', 'A'), r'[\p{Ll}\p{Lo}]+', 'a')"""
# What a value is recognized by, as SQL over `value`, and how much each trait counts.
FEATURES = {
    "shape": (_SHAPE_SQL, 0.5),
    "start": ("left(value, 2)", 0.25),
    "whole": ("value", 0.25),
}
# Every trait is taken to have this share in every column, on top of what was seen, so rare ones weigh little.
BACKGROUND_SHARE = 1e-4

MIN_SIMILARITY = 0.25
# Some columns look alike, such as cost and price, so standing in the declared place earns this much.
SAME_POSITION_BONUS = 0.15

_RECORD_KEY = ["file_path", "record_no"]


def _extract_features(cells: DataFrame) -> DataFrame:
    """One row per non-null ``value`` and trait, with the ``trait`` hashed and its ``weight``."""
    traits = [
        f"xxhash64('{name}', {sql}), {weight}D"
        for name, (sql, weight) in FEATURES.items()
    ]
    stacked = f"stack({len(traits)}, {', '.join(traits)}) AS (trait, weight)"
    return cells.filter("value IS NOT NULL").selectExpr("*", stacked)


def build_feature_lookup(loaded: DataFrame, table: TableSpec) -> LookupTable:
    """For each ``trait``, its ``shares``: a map from column name to the share of values that have it."""
    filled = loaded.selectExpr(
        *(f"count({quoted(name)})" for name in table.column_names)
    ).collect()[0]
    totals = ", ".join(
        f"{sql_text(name)}, {total}L"
        for name, total in zip(table.column_names, filled, strict=True)
    )
    shares = (
        _extract_features(value_counts(loaded, table.column_names))
        .groupBy("trait", "column_name")
        .agg(expr(f"sum(occurrences) / map({totals})[column_name] AS share"))
    )
    by_column = map_from_entries(collect_list(struct("column_name", "share")))
    return LookupTable(
        shares.groupBy("trait").agg(by_column.alias("shares")), ["trait"]
    )


def match_columns(
    chunks: DataFrame, traits: LookupTable, table: TableSpec
) -> DataFrame:
    """Map each column of the files that can't be read by name to a declared column, or to none.

    A column that bears a declared name keeps it. The others compete for the remaining names by
    ``resemblance``, the overlap (0 to 1) between their values' traits and a loaded column's, and no
    name is given twice in a file. A first record is a header if it holds a declared name, or puts words
    above most of the columns of numbers, ids and dates; otherwise it is data.
    """
    refused = parse_records(
        chunks.filter(f"size({invalid_names_sql(table.column_names)}) > 0")
    )
    records = materialize(
        refused.filter("NOT is_ragged").select(
            *_RECORD_KEY, "header", "fields", "is_ragged"
        )
    )
    verdicts = classify_headers(records).selectExpr(
        "file_path", "2 * titled_columns > typed_columns AS is_titled"
    )
    files = (
        LookupTable(verdicts, ["file_path"])
        .attach(records)
        .withColumn("declared", lit(table.column_names))
        .withColumn(
            "is_headed", expr("is_titled OR arrays_overlap(header, declared) IS TRUE")
        )
    )
    cells = files.selectExpr("*", "posexplode(fields) AS (position, value)")
    columns = cells.filter("record_no = 0").selectExpr(
        "file_path",
        "position",
        "IF(is_headed, value, NULL) AS source_name",
        "IF(array_contains(declared, header[position]) AND array_position(header, header[position]) = position + 1,"
        " header[position], NULL) AS own_name",
        "array_except(declared, header) AS free_names",
        "get(declared, position) AS name_of_place",
    )
    offers = (
        columns.filter("own_name IS NULL")
        .join(
            _score_column_similarity(
                cells.filter("record_no > 0 OR NOT is_headed"), traits
            ),
            ["file_path", "position"],
        )
        .filter("array_contains(free_names, column_name)")
        .withColumn(
            "score",
            expr(
                f"resemblance + IF(column_name = name_of_place, {SAME_POSITION_BONUS}D, 0)"
            ),
        )
        .filter(col("score") >= MIN_SIMILARITY)
    )
    return columns.join(
        _match_greedily(offers), ["file_path", "position"], "left"
    ).selectExpr(
        "file_path",
        "position + 1 AS column_no",
        "source_name",
        "coalesce(own_name, column_name) AS column_name",
        "CASE WHEN own_name IS NOT NULL THEN 'name' WHEN column_name IS NOT NULL THEN 'values'"
        " ELSE 'unmatched' END AS matched_by",
        "resemblance",
    )


def _score_column_similarity(cells: DataFrame, traits: LookupTable) -> DataFrame:
    column = ["file_path", "position"]
    counts = (
        _extract_features(cells)
        .groupBy(*column, "trait", "weight")
        .agg(count("*").alias("occurrences"))
    )
    filled = cells.groupBy(column).agg(count("value").alias("filled"))
    return (
        traits.attach(counts, "inner")
        .join(filled, column)
        .selectExpr("*", "explode(shares) AS (column_name, share)")
        .groupBy(*column, "column_name")
        .agg(
            expr(
                "round(sum(weight * least(occurrences / filled, share)), 6) AS resemblance"
            )
        )
    )


def _match_greedily(offers: DataFrame) -> DataFrame:
    """Accept each file's offers from the best down, skipping columns and names that are taken.

    A file has at most one offer per pair of its own and declared columns, whatever its length.
    """
    ranked = sort_array(
        collect_list(struct("score", "position", "column_name", "resemblance")),
        asc=False,
    )
    accepted = """
        aggregate(offers, slice(offers, 1, 0), (taken, offer) -> IF(
            exists(taken, t -> t.position = offer.position OR t.column_name = offer.column_name),
            taken,
            taken || array(offer)))"""
    return (
        offers.groupBy("file_path")
        .agg(ranked.alias("offers"))
        .selectExpr("file_path", f"inline({accepted})")
    )


def repair_records(
    records: DataFrame, traits: LookupTable, table: TableSpec
) -> DataFrame:
    """One row per ragged record, with the ``repair`` that best explains it and the resulting values.

    ``rejoined``
        An unquoted line break cut the record; the next one, marked ``continuation``, completes it.
    ``joined``
        Unquoted commas cut a value; the surplus fields are put together again.
    ``dropped``
        The surplus fields belong to no column.
    ``padded``
        Fields are missing; their columns are null.

    ``at_field`` is where the repair starts, from 1. A record is ``recovered`` if it then fits the
    declared types and widths; otherwise ``reasons`` says what is still wrong.
    """
    ragged = materialize(
        records.filter("is_ragged").select(
            *_RECORD_KEY, "header", "fields", "raw_record"
        )
    )
    guesses = ragged.join(
        _score_field_alignments(ensure_parallelism(ragged, *_RECORD_KEY), traits),
        _RECORD_KEY,
        "left",
    )
    repairs = (
        _realign_fields(guesses)
        .join(_rejoin_split_records(ragged, table), _RECORD_KEY, "left")
        .selectExpr(
            *_RECORD_KEY,
            "header",
            "raw_record",
            "size(fields) AS found_fields",
            "inline(array(coalesce(rejoined, realigned)))",
        )
    )
    bindings = _bindings(table)
    reasons = f"IF(size({invalid_names_sql(table.column_names)}) > 0, 'header', {reasons_sql(bindings)})"
    return (
        _with_ordered_fields(repairs, table)
        .selectExpr("*", f"{reasons} AS {REASONS}")
        .selectExpr(
            *_RECORD_KEY,
            *(
                "found_fields",
                "repair",
                "at_field",
                f"{REASONS} IS NULL AS recovered",
                REASONS,
            ),
            *as_columns({bound.field.name: bound.typed_sql for bound in bindings}),
            "raw_record",
        )
    )


def _with_ordered_fields(records: DataFrame, table: TableSpec) -> DataFrame:
    """Add ``ordered``: the fields by declared name. As a generator, it isn't copied into later filters."""
    ordered = f"transform({sql_array(table.column_names)}, name -> get(fields, int(array_position(header, name)) - 1))"
    return records.selectExpr("*", f"explode(array({ordered})) AS ordered")


def _bindings(table: TableSpec) -> list[FieldBinding]:
    return [
        FieldBinding(field, f"get(ordered, {position})")
        for position, field in enumerate(table.fields)
    ]


def _rejoin_split_records(ragged: DataFrame, table: TableSpec) -> DataFrame:
    """Both halves of each record that fits the table once a line break is put back into it."""
    tails = ragged.selectExpr(
        "file_path", "record_no - 1 AS record_no", "fields AS tail"
    )
    seam = r"coalesce(element_at(fields, -1), '') || '\n' || coalesce(tail[0], '')"
    wholes = (
        ragged.join(tails, _RECORD_KEY)
        .filter("size(fields) + size(tail) - 1 = size(header)")
        .selectExpr(
            *_RECORD_KEY,
            "header",
            "size(fields) AS at_field",
            f"slice(fields, 1, size(fields) - 1) || array({seam}) || slice(tail, 2, size(tail)) AS fields",
        )
    )
    fitting = (
        _with_ordered_fields(wholes, table)
        .filter(f"{reasons_sql(_bindings(table))} IS NULL")
        .drop("ordered")
    )
    fitting = materialize(fitting)
    # A record that completes one record can't also start the next.
    heads = fitting.join(
        fitting.selectExpr("file_path", "record_no + 1 AS record_no"),
        _RECORD_KEY,
        "anti",
    )
    head = _repair_sql("'rejoined'", "at_field", "fields")
    tail = _repair_sql("'continuation'", "NULL", "NULL")
    halves = heads.selectExpr(
        *_RECORD_KEY, f"posexplode(array({head}, {tail})) AS (half, rejoined)"
    )
    return halves.selectExpr("file_path", "record_no + half AS record_no", "rejoined")


def _score_field_alignments(ragged: DataFrame, traits: LookupTable) -> DataFrame:
    """Each record's ``evidence``: how usual its values would be in the columns that they could belong to.

    A field before the damage ``stays`` in its column, and one after it ``shifts`` by the surplus.
    With a surplus, each run of fields that could be one value is weighed too, marked ``is_run``.
    """
    run = "array_join(slice(fields, i + 1, surplus + 1), ',', '')"
    values = (
        "transform(fields, (field, i) -> struct(false AS is_run, i + 1 AS place, field AS value)) || IF(surplus > 0,"
        f" transform(header, (name, i) -> struct(true AS is_run, i + 1 AS place, {run} AS value)), array())"
    )
    cells = ragged.withColumn("surplus", _extra_field_count()).selectExpr(
        *_RECORD_KEY, "header", "surplus", f"inline({values})"
    )

    def usual_in(position: str) -> Column:
        return expr(
            f"sum(weight * log1p(coalesce(shares[get(header, {position})], 0) / {BACKGROUND_SHARE}))"
        )

    return (
        traits.attach(_extract_features(cells), "inner")
        .groupBy(*_RECORD_KEY, "is_run", "place")
        .agg(
            usual_in("place - 1").alias("stays"),
            usual_in("place - 1 - surplus").alias("shifts"),
        )
        .groupBy(_RECORD_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(is_run, place, stays, shifts))) AS evidence"
            )
        )
    )


def _realign_fields(guesses: DataFrame) -> DataFrame:
    """Add ``realigned``: of all ways to reach the header's field count at one place, the best supported."""
    # The first field after those that a repair consumes.
    resumes = "at_field + CASE repair WHEN 'padded' THEN 0 WHEN 'dropped' THEN surplus ELSE surplus + 1 END"
    support = f"""round(aggregate(evidence, 0D, (total, e) -> total + CASE
        WHEN e.is_run THEN IF(repair = 'joined' AND e.place = at_field, e.stays, 0)
        WHEN e.place < at_field THEN e.stays
        WHEN e.place >= {resumes} THEN e.shifts ELSE 0 END), 6)"""
    # Of equally likely repairs take the last: records are more often cut short or trailed by notes.
    best = f"""array_max(transform(IF(surplus < 0, array('padded'), array('joined', 'dropped')), repair -> array_max(
        transform(sequence(1, least(size(fields), size(header)) + int(repair != 'joined')),
            at_field -> struct({support} AS support, at_field, repair)))))"""
    inserted = """CASE repair
        WHEN 'padded' THEN array_repeat(string(NULL), -surplus)
        WHEN 'joined' THEN array(array_join(slice(fields, at_field, surplus + 1), ',', ''))
        ELSE array() END"""
    fields = f"slice(fields, 1, at_field - 1) || {inserted} || slice(fields, {resumes}, size(fields))"
    return (
        guesses.withColumn("surplus", _extra_field_count())
        .selectExpr("*", f"inline(array({best}))")
        .selectExpr(
            *guesses.columns,
            f"{_repair_sql('repair', 'at_field', fields)} AS realigned",
        )
    )


def _extra_field_count() -> Column:
    return expr("size(fields) - size(header)")


def _repair_sql(repair: str, at_field: str, fields: str) -> str:
    return f"struct({repair} AS repair, int({at_field}) AS at_field, CAST({fields} AS array<string>) AS fields)"
