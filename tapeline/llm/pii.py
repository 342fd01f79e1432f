"""Format-preserving pseudonymization of PII using only built-in Spark functions.

A keyed permutation maps each valid card number, IBAN, social security number, IP address, phone
number, date, email address or secret to another valid one. The mapping is one-to-one and
deterministic across documents and runs, and needs no lookup table or shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tapeline.llm.columns import let, text_or_empty, with_struct_fields
from tapeline.llm.feistel import permute
from tapeline.llm.pii_formats import FORMATS, PiiFormat

_CANDIDATE_PATTERN = f"(?<![A-Za-z0-9])(?:{'|'.join(fmt.pattern for fmt in FORMATS)})"

# Every format contains one of these characters, and scanning for them is much cheaper than the full pattern.
_PREFILTER_PATTERN = "[0-9@]"


def _interleave(separators: Column, values: Column) -> Column:
    return concat_ws(
        "",
        zip_with(
            separators, values, lambda separator, value: concat_ws("", separator, value)
        ),
    )


def _dispatch_by_format(
    format_index: Column, build_expr: Callable[[PiiFormat], Column]
) -> Column:
    return coalesce(
        *[
            when(format_index == index, build_expr(fmt))
            for index, fmt in enumerate(FORMATS)
        ]
    )


def _pseudonymize_candidate(candidate: Column, key: str) -> Column:
    """Return a struct of ``kind`` and ``pseudonym``. Invalid candidates are returned unchanged with a null kind."""

    def apply_format(format_index: Column) -> Column:
        kind, field_pattern = (
            lit([getattr(fmt, name) for fmt in FORMATS])[format_index]
            for name in ("kind", "slots")
        )

        def pseudonymize_fields(fields: Column) -> Column:
            def build_replacement(values: Column) -> Column:
                separators = split(candidate, field_pattern)
                new_fields = _dispatch_by_format(
                    format_index, lambda fmt: fmt.fill(fields, values)
                )
                pseudonym = when(values.isNull(), candidate).otherwise(
                    _interleave(separators, new_fields)
                )
                return struct(
                    when(values.isNotNull(), kind).alias("kind"),
                    pseudonym.alias("pseudonym"),
                )

            symbols = _dispatch_by_format(format_index, lambda fmt: fmt.symbols(fields))
            return let(
                let(
                    symbols,
                    lambda syms: when(syms.isNotNull(), permute(syms, key, kind)),
                ),
                build_replacement,
            )

        return let(regexp_extract_all(candidate, field_pattern, 0), pseudonymize_fields)

    format_matches = [
        when(candidate.rlike(f"^(?:{fmt.pattern})$"), index)
        for index, fmt in enumerate(FORMATS)
    ]
    return let(coalesce(*format_matches), apply_format)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``pii_kinds`` (the kinds replaced, in order) and ``n_pii``.

    Candidates that fail validation, such as a wrong check digit or February 30, are left unchanged.
    Anyone with the ``key`` can reverse the mapping, and the key appears in the query plan, so treat
    plans and event logs as secret too.

    Null text stays null. Rows are processed independently, so ids may be null or duplicated. Other
    columns are preserved unless their names collide with an added column.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    text = text_or_empty()
    candidates = when(
        text.rlike(_PREFILTER_PATTERN),
        regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0),
    ).otherwise(array())

    def apply_replacements(replacements: Column) -> Column:
        kinds = array_compact(replacements["kind"])
        pseudonymized_text = _interleave(
            split(text, _CANDIDATE_PATTERN), replacements["pseudonym"]
        )
        return struct(
            when(size(kinds) > 0, pseudonymized_text)
            .otherwise(col("text"))
            .alias("text"),
            kinds.alias("pii_kinds"),
            size(kinds).cast("bigint").alias("n_pii"),
        )

    return with_struct_fields(
        docs,
        let(
            transform(
                candidates, lambda candidate: _pseudonymize_candidate(candidate, key)
            ),
            apply_replacements,
        ),
    )
