"""Test PII pseudonymization. All personal data and keys in this module are synthetic."""

import hashlib
import random
import re
import unicodedata
from datetime import date, datetime, timedelta

import pytest
import xxhash

from cohortspark.llm.pii import pseudonymize, restore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import executed_plan

KEY = b"test key"
VALID_PII = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "(202) 555-0143",
        "202 555 0143",
        "+44 20 7946 0958",
    ],
    "iban": [
        *(
            "GB82WEST12345698765432",
            "DE89 3704 0044 0532 0130 00",
            "FR14 2004 1010 0505 0001 3M02 606",
        ),
        "BE68 5390 0754 7034",
    ],
    "ssn": ["123-45-6789", "667-01-0001"],
    "ipv4": ["192.0.2.17", "0.0.0.0", "255.255.255.255"],
    "date": [
        "2024-02-29",
        "02/29/2024",
        "29.02.2024",
        "29/02/2024",
        "25/12/1980",
        "1900-01-01",
        "2099-12-31",
    ],
    "email": [
        "Ann.Lee+7@mail3.example.com",
        "é.9@example.org",
        "Иван@example.org",
        "用户@example.org",
    ],
}
INVALID_PII = [
    *(
        "4111111111111112",
        "a4111111111111111",
        "0.4111111111111111",
        "2025550143",
        "666-12-3456",
        "123-00-4567",
    ),
    *(
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
        "13/13/2020",
        "version 4.0.",
        "a@b",
        "...@example.org",
    ),
    "GB83WEST12345698765432",
]


def shape(text: str) -> str:
    return "".join(
        unicodedata.category(c) + str(ord(c) // 128) if c.isalnum() else c for c in text
    )


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def pseudonyms(spark, values: list[str], key: bytes = KEY) -> list[str]:
    return [row["text"] for row in by_id(pseudonymize(documents(spark, values), key))]


def test_pseudonymization_preserves_format_and_is_reversible(spark):
    values = [
        (kind, value) for kind, examples in VALID_PII.items() for value in examples
    ]
    texts = [f"See {value}, or ({value})!!" for _, value in values]
    masked_df = pseudonymize(
        with_conflicting_columns(documents(spark, texts), "PII", "kind"), KEY
    )
    for row, text, (kind, value) in zip(by_id(masked_df), texts, values, strict=True):
        assert value not in row["text"] and shape(row["text"]) == shape(text)
        assert row["pii"] == [row["pii"][0]] * 2 and row["pii"][0]["kind"] == kind
    assert [row["text"] for row in by_id(restore(masked_df, KEY))] == texts
    assert not any(
        operator in executed_plan(masked_df)
        for operator in ("Python", "Pandas", "Arrow", "Exchange")
    )


def test_pseudonyms_are_valid_and_consistent_across_formats(spark):
    values = [value for examples in VALID_PII.values() for value in examples]
    masked = dict(zip(values, pseudonyms(spark, values)))
    assert all(
        passes_luhn(masked[card]) and masked[card][0] == card[0]
        for card in VALID_PII["card"]
    )
    for iban in (masked[value].replace(" ", "") for value in VALID_PII["iban"]):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert masked["4111 1111 1111 1111"].replace(" ", "") == masked["4111111111111111"]
    assert (
        len(
            {re.sub(r"\D", "", masked[phone])[-10:] for phone in VALID_PII["phone"][:4]}
        )
        == 1
    )
    date_formats = zip(
        VALID_PII["date"], ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%d/%m/%Y")
    )
    assert (
        len(
            {datetime.strptime(masked[date_str], fmt) for date_str, fmt in date_formats}
        )
        == 1
    )
    assert not set(pseudonyms(spark, VALID_PII["card"], b"another key")) & set(
        masked.values()
    )


def test_pseudonym_is_independent_of_adjacent_numbers(spark):
    values = [value for examples in VALID_PII.values() for value in examples]
    templates = [
        "pay {} 100 EUR",
        "order 2024 {}",
        "{} 24 hours",
        "{} 2024",
        "100 200 {}",
        "1234 0000 {} 9999 7",
    ]
    cases = [(template, [value]) for template in templates for value in values]
    cases += [("{} {}", [left, right]) for left in values for right in values]
    results = pseudonyms(
        spark, values + [template.format(*args) for template, args in cases]
    )
    pseudonym_by_value = dict(zip(values, results))
    expected_texts = (
        template.format(*map(pseudonym_by_value.get, args)) for template, args in cases
    )
    assert [
        case
        for case, actual, expected in zip(cases, results[len(values) :], expected_texts)
        if actual != expected
    ] == []


def pseudonymize_digits(digits: list[int], radices: list[int], kind: str) -> list[int]:
    """Encrypt the digits with ten Feistel rounds, increment by one, then decrypt."""

    def apply_feistel_rounds(rounds: range, sign: int) -> None:
        for round_no in rounds:
            message = "|".join(
                map(
                    str,
                    [
                        KEY.hex(),
                        kind,
                        round_no,
                        *digits[1 - round_no % 2 :: 2],
                        KEY.hex(),
                    ],
                )
            )
            seed = xxhash.xxh64_intdigest(
                hashlib.sha256(message.encode()).hexdigest().encode(), 42
            )
            for n in range(round_no % 2, len(digits), 2):
                offset = int.from_bytes(
                    xxhash.xxh64_digest(n.to_bytes(4, "little"), seed), signed=True
                )
                digits[n] = (digits[n] + sign * offset) % radices[n]

    apply_feistel_rounds(range(1, 11), 1)
    for n, radix in enumerate(radices):
        digits[n] = (digits[n] + 1) % radix
        if digits[n]:
            break
    apply_feistel_rounds(range(10, 0, -1), -1)
    return digits


def plainly(word: str) -> str:
    if word.isdigit() and 13 <= len(word) <= 19 and passes_luhn(word):
        payload = word[0] + "".join(
            map(
                str,
                pseudonymize_digits(
                    list(map(int, word[1:-1])), [10] * (len(word) - 2), "card"
                ),
            )
        )
        return next(
            payload + check_digit
            for check_digit in "0123456789"
            if passes_luhn(payload + check_digit)
        )
    if word.startswith("+33"):
        return "+33" + "".join(
            map(str, pseudonymize_digits(list(map(int, word[3:])), [10] * 9, "phone"))
        )
    if "@" in word:
        local_part, domain = word.split("@")
        letters = pseudonymize_digits(
            [ord(letter) - 97 for letter in local_part], [26] * len(local_part), "email"
        )
        return "".join(chr(97 + letter) for letter in letters) + "@" + domain
    if word.count(".") == 3 and max(octets := list(map(int, word.split(".")))) < 256:
        ranges = [
            next(r for r in (range(10), range(10, 100), range(100, 256)) if octet in r)
            for octet in octets
        ]
        indices = pseudonymize_digits(
            [r.index(octet) for r, octet in zip(ranges, octets)],
            list(map(len, ranges)),
            "ipv4",
        )
        return ".".join(str(r[n]) for r, n in zip(ranges, indices))
    return word


def test_matches_reference_scanner_and_feistel_network(spark):
    rng = random.Random(0)
    generators = [
        lambda: str(rng.randrange(10 ** rng.randint(11, 21))),
        lambda: f"+33{rng.randrange(10**9):09d}",
        lambda: "".join(rng.choices("abcxyz", k=rng.randint(1, 9))) + "@example.org",
        lambda: ".".join(str(rng.randrange(280)) for _ in range(4)),
        lambda: "and",
    ]
    texts = [
        " ".join(
            generate() for generate in rng.choices(generators, [6, 1, 1, 1, 1], k=30)
        )
        for _ in range(40)
    ]
    assert pseudonyms(spark, texts) == [
        " ".join(map(plainly, text.split())) for text in texts
    ]


def test_pseudonymization_is_a_permutation_without_fixed_points(spark):
    emails = [
        f"{letter}{digit}@example.org"
        for letter in "abcdefghijklmnopqrstuvwxyz"
        for digit in range(10)
    ]
    dates = [str(date(1900, 1, 1) + timedelta(n)) for n in range(0, 73_049, 97)]
    masked = pseudonyms(spark, emails + dates)
    assert sorted(masked[:260]) == emails and all(
        value != pseudonym for value, pseudonym in zip(emails + dates, masked)
    )
    assert len({date.fromisoformat(date_str) for date_str in masked[260:]}) == len(
        dates
    )


def test_non_pii_text_is_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *INVALID_PII,
        *INVALID_PII,
        "7" * 100_000,
        generate_text(1, 20_000),
    ]
    rows = by_id(pseudonymize(documents(spark, texts), KEY))
    assert [(row["text"], row["pii"]) for row in rows] == [(text, []) for text in texts]
    assert pseudonymize(documents(spark, []), KEY).collect() == []
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, []), b"")
