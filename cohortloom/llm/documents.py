"""Shared helpers for all operators: text sanitization, the word pattern, document keys and join hints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.sql import quote

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Broadcast row limit. With a few fixed-width columns, this amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def sanitize_text(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def document_key() -> Column:
    """Return the join key for per-document results: the id, plus a hash to distinguish texts that share an id.

    The key is a struct, so it is never null and still matches in a join when the id is null.
    """
    return F.struct("doc_id", F.xxhash64(sanitize_text()).alias("text_hash"))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns to get a deterministic tiebreaker that does not depend on row order."""
    return F.xxhash64(
        *(
            F.coalesce(F.col(quote(name)).cast("string"), F.lit("\0"))
            for name in df.columns
        )
    )


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def prepare_join_side(aggregate_df: DataFrame, max_rows: int) -> DataFrame:
    """Prepare a narrow aggregate of at most `max_rows` rows for a join back to potentially skewed data.

    Small aggregates are broadcast. Larger ones get a rebalance hint that discards their existing
    partitioning, because adaptive query execution only splits a skewed key when both sides of the
    join read directly from a shuffle.
    """
    return (
        F.broadcast(aggregate_df)
        if max_rows <= MAX_BROADCAST_ROWS
        else aggregate_df.hint("rebalance")
    )
