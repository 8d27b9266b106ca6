"""PII format definitions: detection patterns, validation, and encoding to and from digits.

Patterns depend only on properties that pseudonymization preserves, so a pseudonym matches the same format as its original.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    decode,
    flatten,
    floor,
    format_string,
    get,
    left,
    lit,
    overlay,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from cohortspark.functions.arrays import evaluate_once

_FIRST_DAY = date(1900, 1, 1)
# 1900-2099 has 200 * 144 "early" dates (day <= 12, so it could be read as a month) and 200 * 221 + 7 * 7 "late" dates.
_EARLY_DAYS = 12
_YEARS = 200
_EARLY_A_YEAR = 144
_LATE_A_YEAR = 221
_LEFT_OVER = 7
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_YEAR = r"(?:19|20)\d\d"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Four or more four-digit groups, none of which starts a date or a card number with a different layout.
_CARD_GROUP = rf"(?!{_YEAR}[-/]\d\d?[-/]\d\d?(?!\d)|\d{{4}}[ -]\d{{6}}[ -]\d{{4}})\d{{4}}(?![\p{{L}}\p{{N}}]|\.\d)"
_CARD_GROUP_SEQUENCE = rf"\d{{4}}(?:[ -]{_CARD_GROUP}){{3,}}+"

# Country codes keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Country calling codes keyed by the typical minimum length of the national number.
CALLING_CODES = {
    8: "32 36 45 47 64 65 852",
    9: "27 31 33 34 39 40 41 46 48 61 81 82 351 353 358 380 420 971 972",
    10: "1 7 20 30 43 44 49 52 54 55 57 63 86 90 91 92 234",
}
# Matches any country calling code. No code is a prefix of another.
_CALLING_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``read`` encodes a match of ``pattern`` as a :func:`mixed_radix` number, or null if it is invalid.

    ``write`` takes the match and replacement digits, and renders them in the match's layout. If a match can contain
    multiple values, ``divide`` splits it into parts that are read independently. It returns null for any other text.
    """

    name: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    divide: Callable[[Column], Column] | None = None


def mixed_radix(digits: Column, radices: Column) -> Column:
    return struct(
        digits.cast("array<int>").alias("digits"),
        radices.cast("array<int>").alias("radices"),
    )


def _standalone_pattern(pattern: str, separators: str) -> str:
    """Wrap ``pattern`` so it cannot match inside a word or a longer number delimited by ``separators``."""
    return rf"(?<![\p{{L}}\p{{N}}])(?<!\d[{separators}])(?:{pattern})(?![\p{{L}}\p{{N}}])(?![{separators}]\d)"


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _decimal(digits: Column) -> Column:
    return mixed_radix(digits, array_repeat(lit(10), size(digits)))


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace each digit in ``value`` with the corresponding element of ``digits``."""
    return array_join(
        zip_with(
            split(value, r"\d"),
            digits,
            lambda segment, digit: concat_ws("", segment, digit),
        ),
        "",
    )


def _luhn_sum(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    weighted_digits = transform(
        reverse(digits),
        lambda digit, index: when(index % 2 == 1, get(doubled, digit)).otherwise(digit),
    )
    return aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit)


def _read_card(value: Column) -> Column:
    digits = _extract_numbers(value)
    return when(
        _luhn_sum(digits) % 10 == 0, _decimal(F.slice(digits, 2, size(digits) - 2))
    )


def _write_card(value: Column, digits: Column) -> Column:
    payload = concat(F.slice(_extract_numbers(value), 1, 1), digits)
    return _replace_digits(
        value,
        array_append(payload, pmod(-_luhn_sum(array_append(payload, 0)), lit(10))),
    )


def _split_card_groups(run: Column) -> Column:
    """Split a run of digit groups into valid card numbers, remaining groups and separators.

    Checks every window of four consecutive groups. When valid windows overlap, those starting with a
    payment card prefix (3 to 6) take precedence, followed by the leftmost.
    """

    def split_groups(groups: Column) -> Column:
        def concat_groups(start: Column, count: int) -> Column:
            return concat(*(get(groups, start + offset) for offset in range(count)))

        def score_window(group: Column, index: Column) -> Column:
            is_valid = _luhn_sum(_extract_numbers(concat_groups(index, 4))) % 10 == 0
            return when(
                is_valid, when(group.rlike("^[3-6]"), "2").otherwise("1")
            ).otherwise("0")

        def extract_parts(marker: Column, index: Column) -> Column:
            segment = (
                when(marker == "C", concat_groups(index, 4))
                .when(marker != "c", concat_groups(index, 1))
                .otherwise("")
            )
            return split(segment, "(?=[ -]$)")

        scores = array_join(transform(groups, score_window), "")
        markers = regexp_replace(
            regexp_replace(scores, r"2\d{3}", "Cccc"), r"1\d{3}", "Cccc"
        )
        return flatten(
            transform(regexp_extract_all(markers, lit("."), 0), extract_parts)
        )

    return when(
        run.rlike(f"^{_CARD_GROUP_SEQUENCE}$"),
        evaluate_once(split(run, "(?<=[ -])"), split_groups),
    )


def _iban_pattern() -> str:
    """Build a regex for IBANs, compact or in groups of four. A grouped match for a known country ends at its IBAN length."""
    layouts = []
    for length, countries in IBAN_COUNTRIES.items():
        group_count, remainder = divmod(length - 4, 4)
        grouped = f"(?: [A-Z0-9]{{4}}){{{group_count}}}" + (
            f" [A-Z0-9]{{{remainder}}}" if remainder else ""
        )
        layouts.append(rf"(?<=(?:{countries.replace(' ', '|')})\d\d){grouped}")
    fallback_layout = r" [A-Z0-9]{4}(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: \d{1,3})?"
    return rf"[A-Z]{{2}}\d\d(?:[A-Z0-9]{{11,30}}|{'|'.join(layouts)}|{fallback_layout})"


def _iban_remainder(value: Column) -> Column:
    """Compute the IBAN mod-97 checksum, moving the first four characters to the end and mapping letters to 10-35."""
    characters = regexp_extract_all(
        concat(substr(value, lit(5)), left(value, lit(4))), lit(r"\w"), 0
    )
    numbers = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )


def _read_iban(value: Column) -> Column:
    digits = _extract_numbers(value)
    check_digits = substring(value, 3, 2).cast("int")
    is_valid = (
        (_iban_remainder(value) == 1) & check_digits.between(2, 98) & (size(digits) > 2)
    )
    return when(is_valid, _decimal(F.slice(digits, 3, size(digits))))


def _write_iban(value: Column, digits: Column) -> Column:
    with_zero_checksum = _replace_digits(value, concat(lit([0, 0]), digits))
    return overlay(
        with_zero_checksum,
        format_string("%02d", 98 - _iban_remainder(with_zero_checksum)),
        3,
    )


def _phone_pattern() -> str:
    """Build the phone number regex. For known countries, a match ends with the digit group that reaches the minimum length."""
    digit = r"(?:(?:[ .-]| ?\(|\) ?)?\d)"
    country_patterns = (
        f"(?:{codes.replace(' ', '|')}){digit}{{{length},12}}?"
        for length, codes in CALLING_CODES.items()
    )
    # A space-separated number must be dialable and must not be the start of a card number.
    space_separated = r"[2-9]\d\d [2-9]\d\d[ -]\d{4}(?!(?: \d{4}){3}(?! \d{4}))"
    north_american = rf"(?:\+?1[ .-]?)?(?:(?:\(\d{{3}}\) ?\d{{3}}[ .-]|\d{{3}}[.-]\d{{3}}[.-])\d{{4}}|{space_separated})"
    return rf"{north_american}|\+(?:{'|'.join(country_patterns)}|[1-9]{digit}{{7,14}})"


def _split_phone(value: Column) -> tuple[Column, Column]:
    """Split the digits into calling code and national number. The code is preserved, so +1 does not affect the pseudonym."""
    digits = _extract_numbers(value)
    calling_code = regexp_extract(
        regexp_replace(value, r"\D", ""), f"^(?:{_CALLING_CODE})", 0
    )
    code_length = when(
        value.startswith("+") | (size(digits) > 10), F.length(calling_code)
    ).otherwise(0)
    return F.slice(digits, 1, code_length), F.slice(digits, code_length + 1, 15)


def _phone_digit_ranges(national: Column) -> Column:
    """Return each digit's minimum (``least``) and ``radix``. In 10-digit numbers, digits 1 and 4 stay within 0-1 or 2-9."""

    def get_digit_range(digit: Column, index: Column) -> Column:
        is_leading = (size(national) == 10) & index.isin(0, 3)
        minimum = when(is_leading & (digit > 1), 2).otherwise(0)
        upper_bound = when(is_leading & (digit < 2), 2).otherwise(10)
        return struct(minimum.alias("least"), (upper_bound - minimum).alias("radix"))

    return transform(national, get_digit_range)


def _read_phone(value: Column) -> Column:
    def encode_national(national: Column) -> Column:
        ranges = _phone_digit_ranges(national)
        return mixed_radix(
            zip_with(national, ranges["least"], lambda digit, minimum: digit - minimum),
            ranges["radix"],
        )

    return when(
        size(_extract_numbers(value)).between(8, 15),
        evaluate_once(_split_phone(value)[1], encode_national),
    )


def _write_phone(value: Column, digits: Column) -> Column:
    calling_code, national = _split_phone(value)
    new_national = zip_with(
        digits,
        evaluate_once(national, _phone_digit_ranges)["least"],
        lambda digit, minimum: digit + minimum,
    )
    return _replace_digits(value, concat(calling_code, new_national))


def _read_ssn(value: Column) -> Column:
    area, group, serial = (get(_extract_numbers(value, r"\d+"), i) for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - 1 - (area > 666).cast("int"), serial - 1, group - 1)
    return when(is_valid, mixed_radix(digits, lit([898, 9999, 99])))


def _write_ssn(_value: Column, digits: Column) -> Column:
    area, serial, group = (get(digits, i) + 1 for i in range(3))
    return format_string(
        "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
    )


def _select_by_octet_width(value: Column, choices: list[int]) -> Column:
    """Map each octet to the entry in ``choices`` for its width (one, two or three digits)."""
    return transform(
        split(value, r"\."), lambda octet: get(lit(choices), F.length(octet) - 1)
    )


def _read_ipv4(value: Column) -> Column:
    digits = zip_with(
        _extract_numbers(value, r"\d+"),
        _select_by_octet_width(value, [0, 10, 100]),
        lambda octet, minimum: octet - minimum,
    )
    return mixed_radix(digits, _select_by_octet_width(value, [10, 90, 156]))


def _write_ipv4(value: Column, digits: Column) -> Column:
    octets = zip_with(
        digits,
        _select_by_octet_width(value, [0, 10, 100]),
        lambda digit, minimum: digit + minimum,
    )
    return array_join(octets.cast("array<string>"), ".")


def _encode_date(day: Column) -> Column:
    """Encode a date's index among the early (day <= 12) or late dates as a two-digit mixed-radix number."""
    month_index = (F.year(day) - _FIRST_DAY.year) * 12 + F.month(day) - 1
    early_index = month_index * _EARLY_DAYS + F.day(day) - 1
    late_index = datediff(day, lit(_FIRST_DAY)) - (month_index + 1) * _EARLY_DAYS

    def encode_index(index: Column, low_radix: int, high_radix: int) -> Column:
        return mixed_radix(
            array(index % low_radix, floor(index / low_radix)),
            lit([low_radix, high_radix]),
        )

    return (
        when(
            F.day(day) <= _EARLY_DAYS, encode_index(early_index, _EARLY_A_YEAR, _YEARS)
        )
        .when(
            late_index < _LATE_A_YEAR * _YEARS,
            encode_index(late_index, _LATE_A_YEAR, _YEARS),
        )
        .when(
            day.isNotNull(),
            encode_index(late_index - _LATE_A_YEAR * _YEARS, _LEFT_OVER, _LEFT_OVER),
        )
    )


def _decode_date(digits: Column, low_radix: Column) -> Column:
    """Invert :func:`_encode_date`. ``low_radix`` identifies which set of dates the digits index into."""
    index = (
        get(digits, 0)
        + low_radix * get(digits, 1)
        + when(low_radix == _LEFT_OVER, _LATE_A_YEAR * _YEARS).otherwise(0)
    )
    early_date = date_add(
        add_months(lit(_FIRST_DAY), (index / _EARLY_DAYS).cast("int")),
        index % _EARLY_DAYS,
    )

    def get_late_candidate(month_index: Column) -> Column:
        day = date_add(lit(_FIRST_DAY), index + (month_index + 1) * _EARLY_DAYS)
        return when(day < add_months(lit(_FIRST_DAY), month_index + 1), day)

    estimated_month = (index / (365.25 / 12 - _EARLY_DAYS)).cast("int")
    late_date = array_min(
        transform(
            sequence(estimated_month - 1, estimated_month + 1), get_late_candidate
        )
    )
    return when(low_radix == _EARLY_A_YEAR, early_date).otherwise(late_date)


def date_format(pattern: str, separator: str, order: str) -> PiiFormat:
    """Build a PII format for dates with the given field ``order``, such as ``dmy``."""

    def read(value: Column) -> Column:
        year, month, day = (
            get(_extract_numbers(value, r"\d+"), order.index(part)) for part in "ymd"
        )
        return evaluate_once(
            concat_ws("-", year, month, day).try_cast("date"), _encode_date
        )

    def render_date(day: Column) -> Column:
        template = separator.join(
            {"y": "%1$d", "m": "%2$02d", "d": "%3$02d"}[part] for part in order
        )
        return format_string(template, F.year(day), F.month(day), F.day(day))

    def write(value: Column, digits: Column) -> Column:
        return evaluate_once(
            evaluate_once(
                get(read(value)["radices"], 0),
                lambda low_radix: _decode_date(digits, low_radix),
            ),
            render_date,
        )

    return PiiFormat("date", pattern, read, write)


def _local_part_chars(value: Column) -> Column:
    return regexp_extract_all(substring_index(value, "@", 1), lit(r"[\p{L}\p{N}]"), 0)


def _alphabet(character: Column) -> Column:
    """Return all characters in the same Unicode category (e.g. lowercase letters) and block of 128 code points."""
    block_start = F.ascii(character) - F.ascii(character) % 128
    hex_codes = transform(
        sequence(block_start, block_start + 127),
        lambda code_point: format_string("%08x", code_point),
    )
    categories = (r"\p{Ll}", r"\p{Lu}", r"\p{N}", r"\p{Lt}\p{Lm}\p{Lo}")
    exclude_pattern = coalesce(
        *(
            when(character.rlike(f"[{category}]"), f"[^{category}]")
            for category in categories
        )
    )
    ascii_alphabet = get(
        F.filter(lit(list(_ALPHABETS)), lambda alphabet: alphabet.contains(character)),
        0,
    )
    return coalesce(
        ascii_alphabet,
        regexp_replace(
            decode(unhex(array_join(hex_codes, "")), "UTF-32"), exclude_pattern, ""
        ),
    )


def _read_email(value: Column) -> Column:
    digits = transform(
        _local_part_chars(value),
        lambda character: position(character, _alphabet(character)) - 1,
    )
    radices = transform(
        _local_part_chars(value), lambda character: F.length(_alphabet(character))
    )
    return when(size(digits) > 0, mixed_radix(digits, radices))


def _write_email(value: Column, digits: Column) -> Column:
    new_characters = zip_with(
        _local_part_chars(value),
        digits,
        lambda character, digit: substring(_alphabet(character), digit + 1, lit(1)),
    )
    segments = split(value, lit(r"[\p{L}\p{N}]"), size(digits) + 1)
    return array_join(
        zip_with(
            segments,
            new_characters,
            lambda segment, character: concat_ws("", segment, character),
        ),
        "",
    )


# Letters and digits in the local part are permuted, each within its own script. The domain is preserved.
EMAIL = PiiFormat(
    "email",
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,254}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,63}+",
    _read_email,
    _write_email,
)
# Card numbers and their pseudonyms both pass the Luhn check. The first digit, which identifies the network, is preserved.
CARD = PiiFormat(
    "card",
    _standalone_pattern(
        _CARD_GROUP_SEQUENCE + r"|\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}", "."
    ),
    _read_card,
    _write_card,
    _split_card_groups,
)
# IBANs and their pseudonyms both have valid check digits. The country code and other letters are preserved.
IBAN = PiiFormat(
    "iban", _standalone_pattern(_iban_pattern(), "."), _read_iban, _write_iban
)
# North American numbers with separators, or international numbers with a plus sign and 8 to 15 digits.
PHONE = PiiFormat(
    "phone", _standalone_pattern(_phone_pattern(), ".-"), _read_phone, _write_phone
)
# Social security numbers whose area, group and serial are within the valid ranges.
SSN = PiiFormat(
    "ssn", _standalone_pattern(r"\d{3}-\d\d-\d{4}", "-"), _read_ssn, _write_ssn
)
# The number of digits in each octet is preserved.
IPV4 = PiiFormat(
    "ipv4",
    _standalone_pattern(rf"{_OCTET}(?:\.{_OCTET}){{3}}", "."),
    _read_ipv4,
    _write_ipv4,
)
# Valid dates from 1900 to 2099. A date maps to the same pseudonym in every layout, with month and day zero-padded.
# Ambiguous slash-separated dates parse month first. Days above 12 stay above 12, so pseudonyms parse in the same order.
DATES = (
    date_format(
        rf"(?<![\p{{L}}\p{{N}}])(?<!\d-){_YEAR}-\d\d-\d\d(?=T\d|(?![\p{{L}}\p{{N}}]|-\d))",
        "-",
        "ymd",
    ),
    date_format(_standalone_pattern(rf"{_YEAR}/\d\d?/\d\d?", "/"), "/", "ymd"),
    date_format(
        _standalone_pattern(rf"(?:0?\d|1[0-2])/\d\d?/{_YEAR}", "/"), "/", "mdy"
    ),
    date_format(
        _standalone_pattern(rf"(?:1[3-9]|[23]\d)/\d\d?/{_YEAR}", "/"), "/", "dmy"
    ),
    date_format(_standalone_pattern(rf"\d\d?\.\d\d?\.{_YEAR}", "."), ".", "dmy"),
)
FORMATS = (EMAIL, PHONE, CARD, IBAN, SSN, IPV4, *DATES)
