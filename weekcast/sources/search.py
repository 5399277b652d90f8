"""Monthly search-interest exports, landed one text line per row.

An export file is: a title line, a blank line, the header
``Month,<term>: (<region>)`` and then ``yyyy-MM,<value>`` lines.  Lines may end
in carriage returns or trailing blanks, values may be ``<1`` or empty, and a
month may be repeated later in the same file (the later line wins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("security_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

HEADER_LINE = 3
# A month field: four-digit year, dash, month 01 to 12.
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
# Header text: "Month," then the term up to the last ": (" and the region.
HEADER_PATTERN = r"^Month,(.*): \("


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


def _trimmed() -> Column:
    return F.regexp_replace(F.col("line"), r"\s+$", "")


def export_months(lines: DataFrame) -> DataFrame:
    """Data lines as (export_id, security_id, line_no, month, gt_interest), not yet de-duplicated.

    Lines after the header whose text before the first comma is a year-month;
    the value is the text after that comma as an integer, NULL when it is not one.
    """
    data = (lines.filter(F.col("line_no") > HEADER_LINE)
                 .withColumn("_text", _trimmed())
                 .withColumn("_month", F.substring_index(F.col("_text"), ",", 1))
                 .filter(F.col("_text").contains(",") & F.col("_month").rlike(MONTH_PATTERN)))
    value_text = F.expr("substr(_text, instr(_text, ',') + 1)")
    return data.select(
        "export_id", "security_id", "line_no",
        F.to_date(F.concat(F.col("_month"), F.lit("-01"))).alias("month"),
        value_text.try_cast("bigint").alias("gt_interest"),
    )


def export_terms(lines: DataFrame) -> DataFrame:
    """(export_id, term) from each export's header line, case and Unicode kept."""
    header = lines.filter(F.col("line_no") == HEADER_LINE)
    return header.select("export_id", F.regexp_extract(_trimmed(), HEADER_PATTERN, 1).alias("term"))


def parse_search_exports(lines: DataFrame) -> DataFrame:
    """One row per export and month: (export_id, security_id, term, month, gt_interest).

    A month given twice takes the line with the greater line_no.  The month
    reduction is a partial aggregation on (export_id, month), so even an
    oversized export is combined map-side; the header join then sees at most
    one row per export and month.
    """
    months = (export_months(lines)
              .groupBy("export_id", "month")
              .agg(F.max_by(F.col("gt_interest"), F.col("line_no")).alias("gt_interest"),
                   F.max_by(F.col("security_id"), F.col("line_no")).alias("security_id")))
    terms = export_terms(lines)
    out = months.join(terms, "export_id", "left")
    return out.select("export_id", "security_id", "term", "month", "gt_interest")


def security_months(lines: DataFrame) -> DataFrame:
    """One row per (security_id, month); the latest line of the latest export wins."""
    rows = export_months(lines)
    return (rows.groupBy("security_id", "month")
                .agg(F.max_by(F.col("gt_interest"),
                              F.struct(F.col("export_id"), F.col("line_no"))).alias("gt_interest")))
