"""Line-level cleaning and document quality filtering using only built-in Spark functions.

No shuffle is required, and no step is more expensive than sorting a single document's words.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tapeline.llm.columns import let, text_or_empty, with_struct_fields, words

LINE_ISSUES = ("boilerplate", "navigation", "punctuation")

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"
_SYMBOL_OR_DOUBLED_MARK = "[#*$%&|<>!?](?:(?<![!?])|(?<=!)!|(?<=[?])[?])"

# Boilerplate notices commonly found around website and file content.
_BOILERPLATE = (
    "all rights reserved",
    r"copyright (?:©|\(c\)|\d{4})",
    r"© ?\d{4}",
    "licensed under",
    "privacy policy",
    "terms of (?:use|service)",
    "cookie (?:policy|settings)",
    "(?:uses?|accept(?: all)?) cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

# Link and button labels, matched only against a whole line.
_MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "(?:log|sign) ?(?:in|out|up)",
    "(?:next|previous)(?: page)?",
    "(?:read|show|load) more",
    "back to top",
    "skip to (?:main )?content",
    "share(?: this)?",
    "contact us",
    "click here",
)

_MENU_SEPARATOR = "[|»›·•]"
_SENTENCE_END = r"""[.!?…؟।]["')\]»”’]*+(?:\s|$)|[。！？]|:\s*+$"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document by word count, repetition, or characters removed during cleaning."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_percent: int = 50


def detect_line_issue(line: Column) -> Column:
    """Return the first of ``LINE_ISSUES`` that applies to a line, or null. Blank lines have no issues.

    - boilerplate: at most 200 characters long and contains a legal, cookie or subscription notice.
    - navigation: a menu entry, or has at least two separators and at least one per 25 characters.
    - punctuation: no sentence ends in its second half, or it has at least three symbols or doubled
      punctuation marks and at least one per 20 characters.
    """
    length = F.length(line)

    def has_high_density(pattern: str, min_count: int, chars_per_match: int) -> Column:
        return regexp_count(line, lit(pattern)) >= greatest(
            lit(min_count), length / chars_per_match
        )

    is_boilerplate = (length <= 200) & line.rlike(f"(?i){'|'.join(_BOILERPLATE)}")
    is_menu_entry = (length <= 40) & line.rlike(
        rf"(?i)^\W*(?:{'|'.join(_MENU_ENTRIES)})[^\w.]*$"
    )
    lacks_sentence_end = ~line.substr((length / 2).cast("int") + 1, length).rlike(
        _SENTENCE_END
    )
    return (
        when(~line.rlike(_WORD_CHARACTER), None)
        .when(is_boilerplate, "boilerplate")
        .when(is_menu_entry | has_high_density(_MENU_SEPARATOR, 2, 25), "navigation")
        .when(
            lacks_sentence_end | has_high_density(_SYMBOL_OR_DOUBLED_MARK, 3, 20),
            "punctuation",
        )
    )


def _keep_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``entries`` whose ``key`` is not unique. The key must be a prefix of their sort order."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                [key(get(sorted_entries, i + offset)) for offset in (-1, 1)]
            ),
        )

    return let(sort_array(entries), filter_adjacent_duplicates)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Trigrams are first sorted as integers, with a hash in the high bits and the start index in the low
    bits. Only those with matching hashes are then compared as strings.
    """

    def pack_trigram(start: Column) -> Column:
        return (
            shiftleft(
                xxhash64(*[get(all_words, start + offset) for offset in range(3)]), 32
            )
            + start
        )

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", F.slice(all_words, start + 1, 3)).alias("run"),
            start.alias("start"),
        )

    packed_trigrams = transform(sequence(lit(0), size(all_words) - 3), pack_trigram)
    candidates = _keep_duplicates(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _keep_duplicates(
        transform(candidates, unpack_trigram), lambda candidate: candidate["run"]
    )
    positions = transform(
        duplicates["start"], lambda start: array(start, start + 1, start + 2)
    )
    return when(
        size(all_words) > 3, size(array_distinct(flatten(positions)))
    ).otherwise(0)


def _compute_word_stats(all_words: Column) -> Column:
    return struct(
        size(all_words).cast("bigint").alias("n_words"),
        F.length(concat_ws("", all_words)).cast("bigint").alias("word_chars"),
        _count_repeated_words(all_words).cast("bigint").alias("n_repeat_words"),
    )


def _compute_line_stats(lines: Column) -> Column:
    non_blank = F.filter(lines["line"], lambda line: line.rlike(_WORD_CHARACTER))
    issue_counts = [
        size(lines) - size(array_remove(lines["fault"], issue)) for issue in LINE_ISSUES
    ]
    return struct(
        let(non_blank, lambda arr: size(arr) - size(array_distinct(arr)))
        .cast("bigint")
        .alias("n_dup_lines"),
        *[
            count.cast("bigint").alias(f"n_{issue}_lines")
            for issue, count in zip(LINE_ISSUES, issue_counts, strict=True)
        ],
        concat_ws(
            "\n", F.filter(lines, lambda line: line["fault"].isNull())["line"]
        ).alias("clean_text"),
    )


def assess(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, which omits lines flagged by ``detect_line_issue``, and a ``kept`` flag to each row.

    Also adds metrics over the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier one), ``n_repeat_words`` (words in a repeated trigram), a line
    count per issue, and ``lost_chars``. ``base_failed`` marks documents that are too short or too
    repetitive. All others are kept unless cleaning removes too much of their text.

    Null text is treated as empty and rejected. Rows are processed independently, so ids may be null or
    duplicated. Other columns are preserved unless their names collide with an added column.
    """
    text = text_or_empty()
    lines = transform(
        split(text, "\n"),
        lambda line: struct(line.alias("line"), detect_line_issue(line).alias("fault")),
    )
    docs = with_struct_fields(
        with_struct_fields(docs, let(lines, _compute_line_stats)),
        let(words(text), _compute_word_stats),
    )
    lost_chars = (F.length(text) - F.length("clean_text")).cast("bigint")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    passes_checks = ~base_failed & (
        100 * lost_chars <= rules.max_lost_percent * F.length(text).cast("bigint")
    )
    result_columns = {
        "lost_chars": lost_chars,
        "base_failed": base_failed,
        "kept": passes_checks,
    }
    return docs.withColumns(
        {"n_symbols": regexp_count(text, lit(_SYMBOL)).cast("bigint")} | result_columns
    )
