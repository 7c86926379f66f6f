"""Flat export of listings: column discovery, the wide table, JSON Lines and
CSV sinks.

A listing's exported keys are its ``field_order``; each value is the listing
column of that name when it is a value column, else the label of that name.
Files are written by the executors in (page_no, card_pos) order: the rows
are range-partitioned and sorted, and part files follow partition order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.enrich import with_values
from ..operators.ordering import number_rows
from ..session import is_small, path_exists, write_table

_ORDER = ["page_no", "card_pos"]


def discover_columns(listings: DataFrame, work_folder: str) -> DataFrame:
    """(col_pos, key): distinct keys of ``field_order`` other than ajax_data,
    ranked by first occurrence in (page_no, card_pos, position) order."""
    keys = listings.select(*_ORDER, F.posexplode("field_order").alias("pos", "key")).where(
        F.col("key") != F.lit("ajax_data"))
    first = keys.groupBy("key").agg(F.min(F.struct(*_ORDER, "pos")).alias("first_seen"))
    ranked = number_rows(first, ["first_seen"], "col_pos", work_folder)
    return ranked.select(F.col("col_pos").cast("int"), "key")


def key_list(columns: DataFrame) -> Column:
    """Scalar: the discovered keys in col_pos order."""
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("col_pos", "key"))), lambda s: s["key"])
    return columns.agg(F.coalesce(ordered, F.array().cast("array<string>"))).scalar()


def pivot_wide(listings: DataFrame, columns: DataFrame) -> DataFrame:
    """(page_no, card_pos, cells): one value per discovered key, null where
    the listing lacks the key. The same projection as a pivot, without its
    shuffle."""
    # A subquery may not sit inside a lambda: bind the key list to a column first.
    with_keys = listings.withColumn("_keys", key_list(columns))
    cells = with_values(lambda values: F.transform(
        F.col("_keys"), lambda k: F.when(F.array_contains(F.col("field_order"), k), F.try_element_at(values, k))))
    return with_keys.select(*_ORDER, cells.alias("cells"))


def flat_projection(listings: DataFrame) -> DataFrame:
    """Long form without the token: (page_no, card_pos, key_pos, key, value)."""
    keys = F.filter(F.col("field_order"), lambda k: k != F.lit("ajax_data"))
    pairs = with_values(lambda values: F.transform(
        keys, lambda k: F.struct(k.alias("key"), F.try_element_at(values, k).alias("value"))))
    exploded = listings.select(*_ORDER, F.posexplode(pairs).alias("key_pos", "pair"))
    return exploded.select(*_ORDER, F.col("key_pos").cast("int"), "pair.key", "pair.value")


def json_string(col: Column) -> Column:
    """The JSON text of a string column (``null`` for null)."""
    listed = F.to_json(F.array(col))
    return listed.substr(F.lit(2), F.length(listed) - 2)


def json_record() -> Column:
    """One JSON object per listing: keys of field_order in order, strings
    except phone (null when attempted without a result) and ajax_data, an
    object with id, t, h, rf in that order."""
    token = F.to_json(F.col("ajax_data"), {"ignoreNullFields": "false"})

    def member(k: Column, values: Column) -> Column:
        value = F.when(k == F.lit("ajax_data"), token).otherwise(json_string(F.try_element_at(values, k)))
        return F.concat(json_string(k), F.lit(":"), value)

    members = with_values(lambda values: F.transform(F.col("field_order"), lambda k: member(k, values)))
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def _ordered_lines(df: DataFrame, line: Column, header: Column | None = None) -> DataFrame:
    """Range-partition and sort on (page_no, card_pos) and emit one text line
    per row; with ``header`` the first line of every partition is preceded by
    it, so every part file starts with the header."""
    placed = df.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    value = line
    if header is not None:
        first = (F.monotonically_increasing_id() % F.lit(1 << 33)) == 0
        value = F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line)
    return placed.select(value.alias("value"))


def write_json_lines(listings: DataFrame, folder: str) -> str:
    """UTF-8 JSON Lines, non-ASCII unescaped, nulls kept; zero listings give
    zero lines."""
    _ordered_lines(listings, json_record()).write.mode("overwrite").text(folder)
    return folder


def csv_cell(value: Column) -> Column:
    """A CSV field: empty for null, quoted (inner quotes doubled) when it
    holds a comma, quote, CR or LF, else as is. No trimming, no escapes."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(value.isNull(), F.lit(""))
            .when(value.rlike('[,"\r\n]'), quoted)
            .otherwise(value))


def write_csv(wide: DataFrame, columns: DataFrame, folder: str) -> bool:
    """Write the wide table as CSV with a header starting every file.
    Without listings there is no CSV: returns False, and an earlier export in
    the folder is overwritten by an empty one."""
    line = F.array_join(F.transform(F.col("cells"), csv_cell), ",")
    if wide.isEmpty():
        if path_exists(wide.sparkSession, folder):
            wide.limit(0).select(line.alias("value")).write.mode("overwrite").text(folder)
        return False
    # The header is one value of the plan, added after the sort, not a column of each shuffled row.
    names = F.transform(F.sort_array(F.collect_list(F.struct("col_pos", "key"))), lambda s: csv_cell(s["key"]))
    header = columns.agg(F.array_join(names, ",")).scalar()
    _ordered_lines(wide, line, header).write.mode("overwrite").text(folder)
    return True


def read_json_lines(spark, folder: str, work_folder: str) -> DataFrame:
    """(line_no, record) in file-name order, then line order."""
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), F.col("value").alias("record"))
    numbered = number_rows(lines, ["file", "block", "seq"], "line_no", work_folder)
    return numbered.select("line_no", "record")


def read_csv_records(spark, folder: str, work_folder: str, n_columns: int) -> DataFrame:
    """(row_no, cells): row 0 is the header, then the records of all files
    in file-name order with their headers removed; null reads as ''.

    Multi-line CSV files are never split, so a file's first record has the
    smallest ``seq`` of that file; the per-file minimum (one row per file)
    marks the headers without shuffling the records."""
    raw = (spark.read.options(header=False, multiLine=True, quote='"', escape='"',
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                              maxColumns=max(1, n_columns))
           .csv(folder))
    cells = F.array(*[F.coalesce(F.col(c), F.lit("")) for c in raw.columns])
    write_table(raw.select(F.col("_metadata.file_name").alias("file"),
                           F.monotonically_increasing_id().alias("seq"), cells.alias("cells")),
                f"{work_folder}/raw")
    rows = spark.read.parquet(f"{work_folder}/raw")
    firsts = rows.groupBy("file").agg(F.min("seq").alias("first_seq"))
    if is_small(firsts):
        firsts = F.broadcast(firsts)
    rows = rows.join(firsts, "file")
    data = number_rows(rows.where(F.col("seq") > F.col("first_seq")).select("file", "seq", "cells"),
                       ["file", "seq"], "n", f"{work_folder}/numbered")
    header = rows.where(F.col("seq") == F.col("first_seq")).orderBy("file").limit(1)
    return header.select(F.lit(0).cast("long").alias("row_no"), "cells").unionByName(
        data.select((F.col("n") + 1).alias("row_no"), "cells"))


def export_run(listings: DataFrame, folder: str) -> dict:
    """Write JSON Lines, CSV and the wide table of one listings table into
    ``folder``, replacing earlier output there."""
    columns = discover_columns(listings, f"{folder}/_work/columns")
    write_table(columns, f"{folder}/columns")
    columns = listings.sparkSession.read.parquet(f"{folder}/columns")
    wide = pivot_wide(listings, columns)
    write_table(wide, f"{folder}/wide")
    write_json_lines(listings, f"{folder}/json")
    wrote_csv = write_csv(listings.sparkSession.read.parquet(f"{folder}/wide"), columns, f"{folder}/csv")
    return {"columns": columns, "csv": wrote_csv}
