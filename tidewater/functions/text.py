"""Word splitting and case mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def split_words(text: Column) -> Column:
    """Tokens of ``text`` split on single spaces, empty tokens dropped.

    Leading, trailing and doubled spaces therefore give no token; a tab is an
    ordinary character and stays inside its token.  Case is kept.
    """
    return F.filter(F.split(text, " ", -1), lambda w: w != F.lit(""))


def words_of_lines(lines: DataFrame, text_col: str = "value",
                   keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per word occurrence: the kept columns, ``pos`` (1-based) and ``word``."""
    return lines.select(*keep, F.posexplode(split_words(F.col(text_col))).alias("pos0", "word")) \
        .select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "word")


def register_upper(spark: SparkSession, name: str = "to_upper") -> str:
    """Register a SQL function ``name(s)`` that upper-cases with full Unicode
    rules ('straße' -> 'STRASSE').  It is a SQL function over the built-in
    ``upper``, so it runs in the JVM with no Python round trip.
    """
    if not name.isidentifier():
        raise ValueError(f"not a function name: {name!r}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN upper(s)")
    return name


def register_words_table_function(spark: SparkSession, name: str = "line_words") -> str:
    """Register a table function ``name(text)`` giving one row ``(pos, word)``
    per word, for ``LATERAL`` joins in SQL.  It follows ``split_words``.

    Built-in ``posexplode`` is the fast path; this form exists for SQL users
    who call a named row-generating function.
    """
    from pyspark.sql.functions import udtf

    @udtf(returnType="pos int, word string", useArrow=True)
    class LineWords:
        def eval(self, text):
            if text is None:
                return
            pos = 0
            for token in text.split(" "):
                if token:
                    pos += 1
                    yield pos, token

    spark.udtf.register(name, LineWords)
    return name
