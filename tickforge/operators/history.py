"""Bar history files: lines of daily.csv, weekly.csv and monthly.csv as text.

Each line is typed row by row; the first good line of a file for a date wins
(lowest line number), so later good lines for that date are ``repeated``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions.clock import calendar_date
from tickforge.functions.numbers import is_decimal_text, price_from_text
from tickforge.functions.text import strip_space
from tickforge.settings import DAILY, MONTHLY, WEEKLY
from tickforge.sources.files import data_files, listed_file, scanned_file

# History file name -> bar period type.
FILE_PERIODS = {"daily.csv": DAILY, "weekly.csv": WEEKLY, "monthly.csv": MONTHLY}

BAD_DATE = "bad_date"
BAD_PRICE = "bad_price"
REPEATED = "repeated"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_PRICES = ("open", "high", "low", "close")


def typed_history(lines: DataFrame) -> DataFrame:
    """History lines without headers and empty lines, typed, with ``problem``
    (NULL, bad_date or bad_price) and ``period_type`` from the file name."""
    period = F.lit(None).cast("string")
    for name, ptype in FILE_PERIODS.items():
        period = F.when(F.col("source_file") == name, F.lit(ptype)).otherwise(period)
    date_text = strip_space("date")
    data = lines.filter(
        F.col("date").isNotNull() & (F.col("date") != F.lit("date")) & (date_text != F.lit(""))
    ).filter(period.isNotNull())
    day = F.when(date_text.rlike(_DATE_TEXT), calendar_date(date_text))
    price_ok = None
    for c in _PRICES:
        ok = F.col(c).isNull() | (F.col(c) == F.lit("")) | (is_decimal_text(c) & price_from_text(c).isNotNull())
        price_ok = ok if price_ok is None else (price_ok & ok)
    problem = F.when(day.isNull(), F.lit(BAD_DATE)).when(~price_ok, F.lit(BAD_PRICE))
    return data.select(
        "market_id",
        "source_file",
        "line_no",
        period.alias("period_type"),
        day.alias("period_date"),
        *[F.when(F.col(c) != F.lit(""), price_from_text(c)).alias(c) for c in _PRICES],
        problem.alias("problem"),
    )


_LINE_KEY = ["market_id", "source_file", "period_date"]


def history_bars(lines: DataFrame) -> DataFrame:
    """Bars from history lines: the first good line (lowest line number) per
    (market, file, date).  An aggregation with ``min_by`` rather than a window,
    so a date repeated on many lines is combined map-side, not sorted in one task."""
    good = typed_history(lines).filter(F.col("problem").isNull())
    return good.groupBy(*_LINE_KEY, "period_type").agg(
        *[F.min_by(c, "line_no").alias(c) for c in _PRICES]
    ).select("market_id", "period_type", "period_date", *_PRICES)


def history_rejects(lines: DataFrame) -> DataFrame:
    """History lines the import cannot use, with the reason: bad_date, bad_price,
    or repeated (a good line whose date an earlier good line of the file had)."""
    typed = typed_history(lines)
    good = typed.filter(F.col("problem").isNull())
    firsts = good.groupBy(*_LINE_KEY).agg(F.min("line_no").alias("first_line"))
    repeated = good.join(firsts, _LINE_KEY).filter(F.col("line_no") > F.col("first_line")).select(
        "market_id", "source_file", "line_no", F.lit(REPEATED).alias("reason"))
    bad = typed.filter(F.col("problem").isNotNull()).select(
        "market_id", "source_file", "line_no", F.col("problem").alias("reason"))
    return bad.unionByName(repeated)


def read_history_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """History CSV files as lines: market_id, source_file, line_no, date, open, high, low, close.

    ``folders`` maps a market to the folder holding its daily.csv, weekly.csv
    and monthly.csv; missing files are left out.  Fields stay text (typing happens in
    ``typed_history``).  One scan reads all files.  Lines are numbered within their file, which has
    a few thousand (the header is line 1): by the part of the file, then by the order of reading.
    """
    files = [(file, market) for market, folder in folders.items() for file in data_files(spark, folder)
             if file.rsplit("/", 1)[-1] in FILE_PERIODS]
    if not files:
        return spark.createDataFrame([], "market_id string, source_file string, line_no int, date string, "
                                         "open string, high string, low string, close string")
    lines = (
        spark.read.option("header", False)
        .schema("date string, open string, high string, low string, close string")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv([file for file, _ in files])
        .select("*", F.col("_metadata.file_name").alias("source_file"), scanned_file().alias("file"),
                F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    )
    markets = spark.createDataFrame(files, "file string, market_id string").withColumn("file", listed_file("file"))
    order = Window.partitionBy("market_id", "source_file").orderBy("place")
    return lines.join(markets, "file").select(
        "market_id", "source_file", F.row_number().over(order).cast("int").alias("line_no"),
        "date", "open", "high", "low", "close",
    )
