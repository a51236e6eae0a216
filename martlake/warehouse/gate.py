"""Loading extract files only if they pass checks, so that a faulty delivery never reaches the reports."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.measures import pct
from martlake.operators.facts import SALE_KEY, check_lines
from martlake.sources.csv_lines import parsed_lines, split_parsed
from martlake.warehouse.loads import append_checked, logged_run, stored_star
from martlake.warehouse.store import Warehouse


def _file_checks(drop_lines: DataFrame, parsed: DataFrame, checked: DataFrame, most_refused_pct: Decimal) -> DataFrame:
    """Per file: its data lines, those that don't parse or break a rule, and whether it may be loaded."""
    delivered = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("delivered_lines"), F.count("reason").alias("malformed_lines"))
    invalid = checked.groupBy("file_name").agg(F.count("reject_reason").alias("invalid_lines"))
    files = drop_lines.select("file_name").distinct().join(delivered, "file_name", "left").join(invalid, "file_name", "left").na.fill(0)
    refused = pct(F.col("malformed_lines") + F.col("invalid_lines"), F.col("delivered_lines"), 0, 0)
    return files.withColumn("refused_pct", refused).withColumn("loaded", F.coalesce(F.col("refused_pct") <= most_refused_pct, F.lit(True)))


def _as_loaded(checked: DataFrame, files: DataFrame) -> DataFrame:
    """Checked lines with the reason why each isn't kept if the passing files are loaded one after another.

    Within a file only the first line of a transaction and product counts, even if it is
    refused; a later file may still bring the sale.
    """
    same_sale = Window.partitionBy(*SALE_KEY)
    lines = checked.join(files.select("file_name", "loaded"), "file_name").withColumn(
        "extract_day", F.get(F.split("file_name", "/"), F.lit(1)))
    repeated = F.lag("file_name").over(same_sale.orderBy("extract_day", "file_name", "line_no")) == F.col("file_name")
    reason = F.when(~F.col("loaded"), "held_file").when(repeated, "duplicate_key").otherwise(F.col("reject_reason"))
    alone = lines.withColumn("reject_reason", reason)
    place = F.row_number().over(same_sale.orderBy(F.col("reject_reason").isNotNull(), "extract_day", "file_name", "line_no"))
    later = F.col("reject_reason").isNull() & (F.col("place") > 1)
    return (alone.withColumn("place", place).withColumn("reject_reason", F.when(later, "duplicate_key").otherwise(F.col("reject_reason")))
            .drop("place", "loaded", "extract_day"))


def load_passing_files(wh: Warehouse, drop_lines: DataFrame, most_refused_pct: Decimal = Decimal("4.00")) -> DataFrame:
    """Load the extract files of which at most ``most_refused_pct`` percent of the lines are refused.

    The stored facts are those of loading each passing file by itself, in order of extract day
    and name, but all files are checked and appended in one go, however many there are. The
    raw lines of the others are kept in ``quarantine/held_files``; given to
    ``loads.incremental_load`` or to this function with a higher limit, they are released.

    Returns one row per file, those without data lines included: how many lines it delivered
    and how many were refused, whether it was loaded, and the facts that it added.
    """
    with logged_run(wh, "incremental") as (run_id, counts):
        parsed = wh.keep("parsed/csv_lines", parsed_lines(drop_lines), run_id)
        valid, malformed = split_parsed(parsed)
        star = stored_star(wh)
        checked = wh.keep("checked/files", check_lines(valid.withColumn("arrival_seq", F.lit(None).cast("bigint")), star.calendar,
                                                       star.customers, star.products, star.stores), run_id)
        files = wh.keep("file_checks", _file_checks(drop_lines, parsed, checked, most_refused_pct), run_id)
        held = files.filter(~F.col("loaded"))
        wh.write_side_table("quarantine/held_files", drop_lines.join(held, "file_name", "left_semi"), run_id)
        wh.write_side_table("quarantine/csv_lines", malformed.join(held, "file_name", "left_anti"), run_id)
        counts["rows_inserted"], lines = append_checked(wh, "checked/sales", _as_loaded(checked, files), run_id)
        counts["rows_processed"] = checked.count()
    added = wh.facts().filter(F.col("load_run") == run_id).select(*SALE_KEY)
    inserted = (lines.filter("reject_reason is null").join(added, SALE_KEY, "left_semi")
                .groupBy("file_name").agg(F.count(F.lit(1)).alias("inserted_lines")))
    return files.join(inserted, "file_name", "left").select(
        "file_name", "delivered_lines", "malformed_lines", "invalid_lines", "refused_pct", "loaded",
        F.coalesce("inserted_lines", F.lit(0)).alias("inserted_lines"))
