"""Synthetic training data for an unlabelled corpus: random PII and hard negatives embedded in words from the corpus."""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import left, lit, xxhash64

from changelake.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    MODEL_BASED_KINDS,
    Span,
    iban_remainder,
    passes_luhn,
)
from changelake.llm.sampling import sample_by_hash
from changelake.llm.tasks import map_batches, to_valid_utf8

DEFAULT_EXAMPLE_COUNT = 6000
# An example needs only a few words, so they are sampled from a document prefix of this length.
CONTEXT_SAMPLE_CHARACTERS = 400
SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"

# In a format, each placeholder expands to one random character from its alphabet, and ~ to a word from the text.
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "123456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
PII_FORMATS = {
    "mailbox": (
        "~ at ~ dot com",
        "~.~ at ~ dot co dot uk",
        "~ [at] ~ [dot] org",
        "~(at)~.net",
        "~## @ ~.com",
        "~.~@~.de",
        "~.##@~#.~.com",
    ),
    "host": (
        "2001:db8:&&&&::&&&",
        "2&&&:&&&&:&&&:&&&&:&&:&&&&:&&&&:&&&&",
        "fe80::&&&&:&&&&",
        "&&:&&:&&:&&:&&:&&",
    ),
    "account": (
        "4###############",
        "4### #### #### ####",
        "5###.####.####.####",
        "5###-####-####-####",
        "37## ###### #####",
        "DE## #### #### #### #### ##",
        "ES######################",
        "GB## ^^^^ #### #### #### ##",
    ),
    "telephone": (
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "+1 (###) ###-####",
        "+%# %## #######",
        "0%# ########",
        "0%##/######",
        "0% ## ## ## ##",
    ),
    "identity": ("%##-##-####", "%## ## ####"),
    "secret": ("AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
}
# These formats count as PII only when preceded by a context keyword.
AMBIGUOUS_FORMATS = {
    "telephone": ("%#########", "%##-####"),
    "identity": ("%########",),
    "account": ("%###############", "%###########"),
    "secret": ("&" * 16, "&" * 32, "&" * 40, "*" * 8, "*" * 12, "*" * 22, "~##~"),
}
NON_PII_FORMATS = (
    "20##-0%-1#",
    "1#.0%.20##",
    "0%/2#/19##",
    "20##-0%-2# 1#:3#:4#",
    "19##-20##",
    "19## 19## 20##",
    "1#:2#:5#",
    "978-#-####-####-#",
    "%.##.####.###",
    "%#.1##.%#.1##",
    "1##.%.2#.%#",
    "% ### ###",
    "%#.###.###",
    "%####.##",
    "#.########",
    "%# %# %# %# %#",
    "%## %# % %###",
    "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
    "~_~_20##_~",
    "~: ~~",
    "~=~~",
    "https://~.org/~/####",
    "~ at ~.com",
    "~ at ~.~",
)
CONNECTOR_TEMPLATES = (" {}", ": {}", "={}", ' = "{}"', " is {}", ". {}")
ENDINGS = ("", "", "", "", ".", ",", "!!", ")", "\n")


def generate_synthetic_examples(
    docs: DataFrame, text: str = "text", examples: int = DEFAULT_EXAMPLE_COUNT
) -> DataFrame:
    """Generate about ``examples`` rows of ``text`` with ground-truth ``spans`` from a non-empty corpus of any size.

    Context words come from up to ``examples`` documents with the lowest hashes. All values are randomly generated
    rather than real PII, and the output is deterministic for a given set of documents.
    """
    texts = docs.select(
        xxhash64(text).alias("seed"),
        left(to_valid_utf8(text), lit(CONTEXT_SAMPLE_CHARACTERS)).alias("text"),
    )
    contexts = sample_by_hash(texts, ["seed"], examples).dropna().distinct()
    examples_per_context = examples // max(contexts.count(), 1)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            generated = [
                _generate_example(
                    random.Random(row["seed"] + i),
                    re.findall(r"[^\W\d_]{1,20}", row["text"]) or ["x"],
                )
                for row in batch.to_pylist()
                for i in range(examples_per_context)
            ]
            yield tuple(zip(*generated, strict=True))

    return map_batches(contexts, generate_batches, f"text string, spans {SPANS_SCHEMA}")


def _generate_example(rng: random.Random, words: list[str]) -> tuple[str, list[Span]]:
    """Return a text with two random values, often adjacent, among a few context words, and its PII spans."""
    text, spans = "", []
    for _ in range(2):
        text += "".join(
            f"{word} " for word in rng.choices(words, k=rng.choice((0, 0, 1, 5, 8)))
        )
        kind = rng.choice(MODEL_BASED_KINDS)
        format_draw = rng.random()
        keywords = CONTEXT_KEYWORDS[MODEL_BASED_KINDS.index(kind)]
        use_keyword = rng.random() < 0.3
        if format_draw < 0.35:
            value = _with_check_digits(
                _fill_random_format(rng, PII_FORMATS[kind], words), kind
            )
        elif format_draw < 0.5 and kind in AMBIGUOUS_FORMATS:
            value = _fill_random_format(rng, AMBIGUOUS_FORMATS[kind], words)
            use_keyword = True
        else:
            formats = (
                AMBIGUOUS_FORMATS.get(kind, NON_PII_FORMATS)
                if format_draw < 0.75
                else NON_PII_FORMATS
            )
            value = _fill_random_format(rng, formats, words)
            kind = None
            keywords = CONTEXT_KEYWORDS[-1]
        prefix, _, suffix = (
            rng.choice(keywords) + rng.choice(CONNECTOR_TEMPLATES)
            if use_keyword
            else ""
        ).partition("{}")
        if rng.random() < 0.1:
            prefix, value = prefix.upper(), value.upper()
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{suffix}{rng.choice(ENDINGS)} "
    return text + " ".join(rng.choices(words, k=rng.randrange(4))), spans


def _fill_random_format(
    rng: random.Random, formats: tuple[str, ...], words: list[str]
) -> str:
    choices = PLACEHOLDER_ALPHABETS | {"~": words}
    return "".join(rng.choice(choices.get(char, char)) for char in rng.choice(formats))


def _with_check_digits(value: str, kind: str) -> str:
    if kind != "account":
        return value
    if value[0].isalpha():
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02d}{value[4:]}"
    return next(
        card
        for digit in string.digits
        if passes_luhn(re.sub(r"\D", "", card := value[:-1] + digit))
    )
