"""PII format definitions: how each kind is detected, validated, encoded as symbols and decoded."""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    day,
    element_at,
    floor,
    forall,
    format_string,
    get,
    instr,
    least,
    length,
    lit,
    lpad,
    month,
    pmod,
    reverse,
    size,
    split,
    substring,
    transform,
    when,
    year,
    zip_with,
)

from tapeline.llm.columns import let
from tapeline.llm.feistel import symbol


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``pattern`` matches a candidate and ``slots`` its fields; separators such as dashes are preserved.

    ``symbols(fields)`` returns the symbols to permute, or null if the candidate is invalid.
    ``fill(fields, values)`` decodes the permuted symbols into the fields of a valid value.
    """

    kind: str
    pattern: str
    slots: str
    symbols: Callable[[Column], Column]
    fill: Callable[[Column, Column], Column]


def _letter_range(first: str, last: str) -> str:
    return "".join(
        letter
        for code in range(ord(first), ord(last) + 1)
        if (letter := chr(code)).isalpha()
    )


# Each character is replaced by one from the same alphabet: ASCII, accented Latin, Greek or Cyrillic.
_NAME_ALPHABETS = (
    digits,
    ascii_lowercase,
    ascii_uppercase,
    *(_letter_range(*bounds) for bounds in ("àþ", "ÀÞ", "Āž", "αω", "ΑΩ", "ая", "АЯ")),
)

# Treat a-f as a separate alphabet so hexadecimal secrets stay hexadecimal.
_SECRET_ALPHABETS = (
    digits,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase[:6],
    ascii_uppercase[6:],
)

_MONTHS = "January February March April May June July August September October November December".split()

# The years 1900 to 2099 span 73,049 days, which factors as 17 * 4,297.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)


def _find_alphabet(character: Column, alphabets: tuple[str, ...]) -> Column:
    matches = F.filter(
        lit(list(alphabets)), lambda alphabet: alphabet.contains(character)
    )
    return coalesce(get(matches, 0), character)


def _character_symbols(characters: Column, alphabets: tuple[str, ...]) -> Column:
    def encode_character(character: Column) -> Column:
        alphabet = _find_alphabet(character, alphabets)
        return let(
            alphabet, lambda chars: symbol(instr(chars, character) - 1, length(chars))
        )

    return transform(characters, encode_character)


def _fill_characters(
    originals: Column, values: Column, alphabets: tuple[str, ...]
) -> Column:
    return zip_with(
        originals,
        values,
        lambda original, value: substring(
            _find_alphabet(original, alphabets), value.cast("int") + 1, 1
        ),
    )


def _make_character_format(
    kind: str, pattern: str, field_pattern: str, alphabets: tuple[str, ...]
) -> PiiFormat:
    return PiiFormat(
        kind,
        pattern,
        field_pattern,
        symbols=lambda fields: _character_symbols(fields, alphabets),
        fill=lambda fields, values: _fill_characters(fields, values, alphabets),
    )


def _digit_symbols(fields: Column) -> Column:
    return transform(fields, lambda digit: symbol(digit, 10))


def _luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for a card number's payload digits."""
    weighted = transform(
        reverse(payload.cast("array<int>")),
        lambda digit, index: when(index % 2 == 1, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return pmod(
        -aggregate(weighted, lit(0), lambda acc, digit: acc + digit), lit(10)
    ).cast("string")


def _card_symbols(fields: Column) -> Column:
    is_valid = _luhn_check_digit(F.slice(fields, 1, size(fields) - 1)) == element_at(
        fields, -1
    )
    return when(is_valid, _digit_symbols(F.slice(fields, 2, size(fields) - 2)))


def _fill_card(fields: Column, values: Column) -> Column:
    """Rebuild a card number, preserving the first digit, which identifies the card network."""
    payload = concat(F.slice(fields, 1, 1), values.cast("array<string>"))
    return array_append(payload, _luhn_check_digit(payload))


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two mod-97 check digits of an IBAN, mapping A-Z to 10-35."""
    numbers = transform(
        concat(account, country), lambda character: conv(character, 36, 10).cast("int")
    )
    remainder = aggregate(
        numbers,
        lit(0),
        lambda acc, number: (acc * when(number > 9, 100).otherwise(10) + number) % 97,
    )
    return lpad((98 - remainder * 100 % 97).cast("string"), 2, "0")


def _iban_symbols(fields: Column) -> Column:
    country = F.slice(fields, 1, 2)
    check_digits = F.slice(fields, 3, 2)
    account = F.slice(fields, 5, size(fields))
    return when(
        _iban_check_digits(country, account) == concat_ws("", check_digits),
        _character_symbols(account, _NAME_ALPHABETS),
    )


def _fill_iban(fields: Column, values: Column) -> Column:
    country = F.slice(fields, 1, 2)
    return let(
        _fill_characters(F.slice(fields, 5, size(fields)), values, _NAME_ALPHABETS),
        lambda account: concat(
            country, split(_iban_check_digits(country, account), ""), account
        ),
    )


def _phone_symbols(fields: Column) -> Column:
    """Encode at most the last ten digits, so a number maps consistently with or without its country code."""
    national_number = F.slice(fields, -least(size(fields), lit(10)), 10)
    return when(size(fields).between(7, 14), _digit_symbols(national_number))


def _fill_phone(fields: Column, values: Column) -> Column:
    return concat(
        F.slice(fields, 1, size(fields) - size(values)), values.cast("array<string>")
    )


def _ssn_symbols(fields: Column) -> Column:
    """Encode a US social security number. All-zero fields, area 666 and areas 900 and above are invalid."""
    area, group, serial = (fields[index].cast("int") for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_index = area - 1 - (area > 666).cast("int")
    return when(
        is_valid,
        array(symbol(area_index, 898), symbol(group - 1, 99), symbol(serial - 1, 9999)),
    )


def _fill_ssn(_: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] >= 665).cast("int")
    return split(
        format_string("%03d %02d %04d", area, values[1] + 1, values[2] + 1), " "
    )


def _min_octet(digit_count: Column) -> Column:
    return element_at(lit([0, 10, 100, 256]), digit_count)


def _ipv4_symbols(fields: Column) -> Column:
    """Encode an IPv4 address so that each octet keeps its digit count."""

    def encode_octet(octet: Column) -> Column:
        min_value = _min_octet(length(octet))
        return symbol(
            octet.cast("int") - min_value, _min_octet(length(octet) + 1) - min_value
        )

    return let(
        transform(fields, encode_octet),
        lambda octets: when(
            forall(octets, lambda octet: octet["value"].between(0, octet["radix"] - 1)),
            octets,
        ),
    )


def _fill_ipv4(fields: Column, values: Column) -> Column:
    return zip_with(
        fields,
        values,
        lambda octet, value: (_min_octet(length(octet)) + value).cast("string"),
    )


def _make_date_format(pattern: str, *field_formats: str) -> PiiFormat:
    """Build a date format from three Spark datetime patterns. A date maps to the same date in every format."""
    num_buckets, days_per_bucket = _DAY_RADICES

    def encode_date(fields: Column) -> Column:
        parts = {fmt[0]: fields[index] for index, fmt in enumerate(field_formats)}
        if "MMMM" in field_formats:
            parts["M"] = array_position(lit(_MONTHS), parts["M"]).cast("string")
        day_offset = datediff(
            concat_ws("-", parts["y"], parts["M"], parts["d"]).try_cast("date"),
            lit(_FIRST_DAY),
        )
        symbols = array(
            symbol(floor(day_offset / days_per_bucket), num_buckets),
            symbol(day_offset % days_per_bucket, days_per_bucket),
        )
        return when(day_offset.between(0, num_buckets * days_per_bucket - 1), symbols)

    def decode_date(_: Column, values: Column) -> Column:
        date = date_add(
            lit(_FIRST_DAY), (values[0] * days_per_bucket + values[1]).cast("int")
        )
        parts = {"y": year(date), "M": month(date), "d": day(date)}
        formatted = {
            fmt: format_string(f"%0{len(fmt)}d", parts[fmt[0]]) for fmt in field_formats
        }
        formatted["MMMM"] = element_at(lit(_MONTHS), parts["M"])
        return array(*[formatted[fmt] for fmt in field_formats])

    return PiiFormat("date", pattern + r"(?!\d)", r"\w+", encode_date, decode_date)


_NUMBER_START = r"(?<!\d[.-])"
_NUMBER_END = r"(?![.-]?\d|[A-Za-z])"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"

# If two patterns match at the same position, the first takes precedence. Matching runs in linear time: all quantifiers
# are bounded except those for a secret's value, which only start after its label and never backtrack.
FORMATS = (
    _make_character_format(
        "email",
        rf"[\p{{L}}\p{{N}}]{_EMAIL_LOCAL_CHAR}{{0,127}}+@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}",
        r"[\p{L}\p{N}](?=.*\.)",
        _NAME_ALPHABETS,
    ),
    _make_character_format(
        "secret",
        r"""(?i:token|secret|password|(?:api|access|secret)[_-]?key)["']? {0,3}[=:] {0,3}["']?"""
        r"(?=[A-Za-z_+/-]*+\d)[\w+/-]{16,}+",
        # The label's "=" or ":" is within the first 16 characters. An unbounded lookahead would take quadratic time.
        r"[A-Za-z0-9](?![^=:]{0,16}+[=:])",
        _SECRET_ALPHABETS,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: \d{1,3})?)(?!\w)",
        r"\w",
        _iban_symbols,
        _fill_iban,
    ),
    PiiFormat(
        "card",
        _NUMBER_START
        + r"[1-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        + _NUMBER_END,
        r"\d",
        _card_symbols,
        _fill_card,
    ),
    PiiFormat(
        "ssn",
        _NUMBER_START + r"\d{3}-\d\d-\d{4}" + _NUMBER_END,
        r"\d+",
        _ssn_symbols,
        _fill_ssn,
    ),
    PiiFormat(
        "ip",
        _NUMBER_START + r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
        r"\d+",
        _ipv4_symbols,
        _fill_ipv4,
    ),
    PiiFormat(
        "phone",
        _NUMBER_START
        + r"(?:(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9]\d{0,14}(?:[ .-]\d{1,8}(?!\d)){0,5})"
        + _NUMBER_END,
        r"(?<!\+)\d",
        _phone_symbols,
        _fill_phone,
    ),
    _make_date_format(r"\d{4}-\d\d-\d\d", "yyyy", "MM", "dd"),
    _make_date_format(r"\d\d\.\d\d\.\d{4}", "dd", "MM", "yyyy"),
    _make_date_format(r"\d\d/\d\d/\d{4}", "MM", "dd", "yyyy"),
    _make_date_format(rf"(?:{'|'.join(_MONTHS)}) \d\d?, \d{{4}}", "MMMM", "d", "yyyy"),
    _make_date_format(rf"\d\d? (?:{'|'.join(_MONTHS)}) \d{{4}}", "d", "MMMM", "yyyy"),
)
