"""Generate labelled examples for an unlabelled corpus by inserting synthetic PII among its words.

Every value is randomly generated from a template, not taken from real personal data. Hard negatives
(non-PII values with similar formats) are inserted too, so that the model learns to tell them apart.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.measures import is_sampled
from holdfast.llm.pii.candidates import KEY_PREFIXES
from holdfast.llm.pii.patterns import Span, extract_digits, iban_remainder, passes_luhn
from holdfast.session import create_small_df

EXAMPLE_COLUMNS = "text string, spans array<struct<kind: string, start: int, end: int>>"
SAMPLED_DOCUMENTS = 200
SAMPLED_WORDS = 2000

# In a template, {d4} expands to four digits and {a3-9} to three to nine lower-case letters. The
# PII span is delimited by < and >.
ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "é": string.ascii_lowercase + "éüñøç",
    "x": string.digits + "abcdef",
    "B": string.ascii_uppercase + "234567",
    "w": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#$%&*",
}
FORMATS = {
    "email": [
        "<{a3-9}.{a3-9}@{a4-9}.{a2-3}>",
        "<{é4-12}@{é4-9}.{a2-3}>",
        "<{a3-9} [at] {a4-9} [dot] {a2-3}>",
        "contact <{a3-9}{d2}(at){a4-9}.{a2-3}>",
    ],
    "ip": [
        "<2{x3}:{x4}:{x4}:{x1-4}:{x4}:{x1-4}:{x4}:{x4}>",
        "<2{x3}:{x3-4}::{x1-4}:{x1-4}>",
        "host <fe80::{x1-4}:{x4}>",
    ],
    "card": [
        "<4{d15}>",
        "<5{d3} {d4} {d4} {d4}>",
        "<4{d3}-{d4}-{d4}-{d4}>",
        "<37{d2} {d6} {d5}>",
        "card <3{d13-14}>",
        "visa <4{d3}.{d4}.{d4}.{d4}>",
    ],
    "phone": [
        "<+1 ({n1}{d2}) {d3}-{d4}>",
        "<({n1}{d2}) {d3}-{d4}>",
        "<{n1}{d2}-{d3}-{d4}>",
        "<{n1}{d2}.{d3}.{d4}>",
        "<+{n2} {d2-3} {d3-4} {d4}>",
        "<0{n1}{d1-2} {d3-4} {d4}>",
        "<0{n1} {d2} {d2} {d2} {d2}>",
        "phone: <{d10}>",
        "call <{n1}{d2}-{d4}>",
        "tel. <0{d2-4} {d6-8}>",
    ],
    "iban": [
        "<{A2}00{d14-20}>",
        "<{A2}00 {d4} {d4} {d4} {d4} {d2}>",
        "IBAN <{A2}00 {A4} {d4} {d4} {d4} {d2}>",
    ],
    "national_id": [
        "<{d3}-{d2}-{d4}>",
        "SSN <{d9}>",
        "social security <{d3} {d2} {d4}>",
    ],
    "secret": [
        *(f"<{prefix}{{B16}}>" for prefix in KEY_PREFIXES if prefix.isupper()),
        *(f"<{prefix}{{w20-40}}>" for prefix in KEY_PREFIXES if not prefix.isupper()),
        "password=<{p8-20}>",
        "passwd: <{a4-8}{d2-4}>",
        "secret=<{x16-32}>",
        'token = "<{x32-64}>"',
        "api_key: '<{w20-40}>'",
        "Bearer <{w24-60}>",
    ],
}
HARD_NEGATIVE_FORMATS = [
    "20{d2}-0{n1}-1{d1}",
    "20{d2}-1{d1}-2{d1} 1{d1}:{d2}:{d2}",
    "1{d1}.0{n1}.19{d2}",
    "19{d2}-20{d2}",
    "19{d2} 19{d2} 20{d2} 20{d2}",
    "(19{d2}) {d2-3}-{d3}",
    "{d1-3} {d1-3} {d1-3} {d1-3} {d1-3}",
    "{n1}{d0-2} {d3} {d3}",
    "{d1-2}.{d5-14}",
    "{d7-19}",
    "version {d1}.{d1-2}.{d3-5}",
    "order {d3}-{d7}-{d7}",
    "invoice {d8-16}",
    "ISBN 978-{d1}-{d4}-{d4}-{d1}",
    "commit {x40}",
    "checksum: {x32-64}",
    "{x8}-{x4}-{x4}-{x4}-{x12}",
    "{A14-24}",
    "{a5-9}_{a5-9}_{a5-9}",
    "{a4-8}{A1}{a4-8}{A1}{a4-8}",
    "{a4-8}={w6-12}",
    "{a4-8}: {a6-12}",
    "password: {a6-10}",
    "password=********",
    "https://{a4-9}.{a3}/{a4-9}/{w8-16}",
    "{x2}:{x2}:{x2}",
]


def generate_synthetic_examples(
    docs: DataFrame, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` short texts with ground-truth ``spans``, using sampled corpus words."""
    rng = random.Random(seed)
    words = _sample_words(docs) or ["text"]
    examples = [_generate_example(rng, words) for _ in range(count)]
    return create_small_df(docs.sparkSession, examples, EXAMPLE_COLUMNS)


def _sample_words(docs: DataFrame) -> list[str]:
    fraction = SAMPLED_DOCUMENTS / max(docs.count(), SAMPLED_DOCUMENTS)
    sampled = docs.filter(is_sampled(fraction, "doc_id"))
    word = F.explode(
        F.regexp_extract_all("text", F.lit(r"(?<!\S)\p{L}{1,15}[.,]?(?!\S)"), 0)
    )
    words = sampled.select(word.alias("word")).distinct()
    return [row.word for row in words.orderBy(F.xxhash64("word")).take(SAMPLED_WORDS)]


def _generate_example(rng: random.Random, words: list[str]) -> tuple[str, list[Span]]:
    """Generate a text with one to three possibly adjacent values, along with its PII spans."""
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        text += "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(5)))
        if rng.random() < 0.5:
            text += _fill_template(rng, rng.choice(HARD_NEGATIVE_FORMATS))
        else:
            kind = rng.choice(list(FORMATS))
            prefix, value, suffix = re.split(
                "[<>]", _fill_template(rng, rng.choice(FORMATS[kind]))
            )
            start = len(text + prefix)
            spans.append(Span(kind, start, start + len(value)))
            text += prefix + _with_checksum(kind, value) + suffix
        text += rng.choice([" ", " ", " ", ", ", "\n"])
    return (text + " ".join(rng.choices(words, k=rng.randrange(3)))).rstrip(), spans


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        alphabet, min_length, max_length = placeholder.groups()
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(ALPHABETS[alphabet], k=length))

    return re.sub(r"\{(\w)(\d+)-?(\d*)\}", expand_placeholder, template)


def _with_checksum(kind: str, value: str) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in candidates if passes_luhn(extract_digits(number))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return value
