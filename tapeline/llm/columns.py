"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    inline,
    lit,
    split,
    transform,
    xxhash64,
)

_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, _WHITE_SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimiser may inline a plain column expression into a lambda, where it would be re-evaluated
    for every element and take quadratic time on long texts.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def document_key(docs: DataFrame) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate IDs. Sorts by ``doc_id``, nulls last."""
    doc_id = docs["doc_id"].cast("bigint")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def qualified_columns(
    df: DataFrame, but: tuple[str, ...] | list[str] = ()
) -> list[Column]:
    """Return the columns of ``df`` except those named in ``but``, qualified to avoid ambiguity after a join."""
    return [
        df[f"`{name.replace('`', '``')}`"]
        for name in df.columns
        if name.lower() not in but
    ]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive ``struct`` expression into columns, replacing existing columns with the same names.

    Using a generator function prevents downstream filters from re-evaluating the expression.
    """
    fields = inline(array(struct))
    return df.select(*qualified_columns(df, but=df.select(fields).columns), fields)
