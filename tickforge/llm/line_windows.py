"""Line deduplication by overlapping windows of three lines.

Three equal lines in a row mark copied text where one common line does not.  The
first occurrence of each window stays; lines that a later occurrence covers go.  A line
only goes when the same line stands earlier in the corpus, so no line is lost for good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.names import free_names

WINDOW_LINES = 3


def window_digests(lines: Column, size: int) -> Column:
    """The digest of each run of ``size`` lines, in order; null where all of them are blank."""
    joined = F.transform(F.sequence(F.lit(1), F.size(lines) - (size - 1)),
                         lambda i: F.concat_ws("\n", F.slice(lines, i, size)))
    return F.transform(joined, lambda window: F.when(window.rlike(r"\S"), F.unhex(F.md5(window))))


def covered_ranges(starts: Column, size: int) -> tuple[Column, Column]:
    """First lines and ends of the stretches that windows at ascending ``starts`` cover."""
    others = F.size(starts) - 1
    before = F.concat(F.array(F.lit(-size - 1)), F.slice(starts, 1, others))
    after = F.concat(F.slice(starts, 2, others), F.array(F.lit(2**31 - 1)))
    begins = F.zip_with(starts, before, lambda start, other: F.when(start - other > size, start))
    ends = F.zip_with(starts, after, lambda start, other: F.when(other - start > size, start + size))
    return F.array_compact(begins), F.array_compact(ends)


def kept_lines(lines: Column, begins: Column, ends: Column) -> Column:
    """The lines outside all ranges, in order."""
    return F.flatten(F.zip_with(F.concat(F.array(F.lit(0)), ends), F.concat(begins, F.array(F.size(lines))),
                                lambda start, end: F.slice(lines, start + 1, end - start)))


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = WINDOW_LINES,
                        removed: str | None = None) -> DataFrame:
    """Return all rows and columns, with the repeated lines cut out of ``text``.

    The order of the corpus is by id, then by position; null ids come first.  Texts that
    are null or have fewer than ``size`` lines, and windows of blank lines, stay as they
    are.  Rows that repeat both id and text count as one document and are treated alike.
    ``removed`` names a column for the number of lines cut (0 if none).
    """
    own_id, own_version, own_begins, own_ends, key, lines = free_names(df, "id", "version", "begins", "ends", "key", "lines")
    # Joined rows carry the split lines instead of the text, so each text is split once.
    df_lines = df.withColumns({key: F.xxhash64(text), lines: F.split(text, "\n")}).drop(text)
    windows = (
        df.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), F.split(text, "\n").alias("lines"))
        .where(F.size("lines") >= size)
        .select("id", "version", F.posexplode(window_digests(F.col("lines"), size)).alias("start", "digest"))
        .where(F.col("digest").isNotNull())
    )
    place = F.struct("id", "version", "start")
    firsts = windows.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    later = windows.join(firsts, "digest").where(place > F.col("first"))
    covered = later.groupBy("id", "version").agg(F.array_sort(F.collect_set("start")).alias("starts"))
    begins, ends = covered_ranges(F.col("starts"), size)
    covered = covered.select(F.col("id").alias(own_id), F.col("version").alias(own_version),
                             begins.alias(own_begins), ends.alias(own_ends))
    joined = df_lines.join(covered, F.col(id_col).eqNullSafe(F.col(own_id)) & (F.col(key) == F.col(own_version)), "left")
    kept = F.when(F.col(own_begins).isNull(), F.col(lines)).otherwise(
        kept_lines(F.col(lines), F.col(own_begins), F.col(own_ends)))
    columns = [F.when(F.col(lines).isNotNull(), F.concat_ws("\n", kept)).alias(text) if c == text else F.col(c)
               for c in df.columns if c != removed]
    if removed:
        gone = F.zip_with(own_ends, own_begins, lambda end, begin: end - begin)
        columns.append(F.coalesce(F.aggregate(gone, F.lit(0), lambda total, n: total + n), F.lit(0)).alias(removed))
    return joined.select(*columns)
