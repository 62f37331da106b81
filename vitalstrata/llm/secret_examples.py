"""Synthetic labelled findings for bootstrapping the secret classifier before any reviewed findings are available.

They are generated from published credential formats and common false positives. None is a real credential. Add
reviewed rows from `secret_scan.extract_candidates` to the training data as they accumulate.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    left,
    lit,
    pmod,
    right,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from vitalstrata.llm.building_blocks import nested_literal
from vitalstrata.llm.secret_scan import CODE_WORDS, CONTEXT_CHARS, VENDOR_PREFIXES

_HEX = digits + "abcdef"
_BASE62 = ascii_letters + digits
_BASE64 = _BASE62 + "+/"

# Templates for the surrounding text; `{}` is the placeholder for the value.
_PROSE_CONTEXTS = (" {} ", " {}. ", "\n{}\n", " {}!! ")
_CREDENTIAL_CONTEXTS = (
    " password={} ",
    " password: {}\n",
    ' token = "{}" ',
    "\nAPI_KEY={}\n",
    ' "secret": "{}", ',
    " Authorization: Bearer {}\n",
    " https://user:{}@",
    " key is {} ",
)
_BENIGN_CONTEXTS = (
    " commit {} ",
    " sha256: {}\n",
    ' checksum = "{}" ',
    " id={} ",
    " {} (md5) ",
    ' "name": "{}", ',
    ": {} ",
    " = {}\n",
    ";base64,{} ",
)

_SAMPLE_PATHS = ("tests/test_login.py", "docs/setup.md", "examples/client.js")
_OTHER_PATHS = ("", "web", "forum", "src/main.py", ".env", "config/production.yaml")
_ALL_PATHS = _SAMPLE_PATHS + _OTHER_PATHS

_VALUE_SPEC_SCHEMA = """struct<
    is_secret: boolean, units: array<string>, least: int, most: int,
    contexts: array<string>, prefixes: array<string>, paths: array<string>
>"""


@dataclass(frozen=True)
class _ValueSpec:
    """Format of a generated value: one of `prefixes`, followed by `least` to `most` items sampled from `units`."""

    is_secret: bool
    units: Sequence[str]
    least: int
    most: int
    contexts: Sequence[str]
    prefixes: Sequence[str] = ("",)
    paths: Sequence[str] = _ALL_PATHS


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str] = CODE_WORDS,
    num_rows: int = 6_000,
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic findings (value, before, after, path, is_secret) using words from `dictionary`."""
    all_contexts = _PROSE_CONTEXTS + _CREDENTIAL_CONTEXTS + _BENIGN_CONTEXTS
    text_contexts = _PROSE_CONTEXTS + _BENIGN_CONTEXTS
    uppercase_words = [word.upper() for word in dictionary]
    specs = (
        _ValueSpec(
            True, ascii_uppercase + digits, 16, 16, all_contexts, ("AKIA", "ASIA")
        ),
        _ValueSpec(True, ascii_uppercase, 16, 16, all_contexts, ("AKIA",)),
        _ValueSpec(True, _BASE62, 20, 60, all_contexts, VENDOR_PREFIXES),
        _ValueSpec(
            True, _BASE64, 100, 400, all_contexts, ("-----BEGIN PRIVATE KEY-----\n",)
        ),
        _ValueSpec(True, _HEX, 16, 64, _CREDENTIAL_CONTEXTS),
        _ValueSpec(True, _BASE64, 20, 64, _CREDENTIAL_CONTEXTS),
        _ValueSpec(True, _BASE62 + "!#$%&*", 8, 24, _CREDENTIAL_CONTEXTS),
        _ValueSpec(
            True,
            ascii_lowercase + digits,
            6,
            15,
            _CREDENTIAL_CONTEXTS,
            paths=_OTHER_PATHS,
        ),
        _ValueSpec(True, digits, 2, 6, _CREDENTIAL_CONTEXTS, dictionary, _OTHER_PATHS),
        _ValueSpec(
            False, digits, 2, 6, _CREDENTIAL_CONTEXTS, dictionary, _SAMPLE_PATHS
        ),
        _ValueSpec(False, "x", 6, 40, all_contexts, ("", "", "", "sk-", "ghp_")),
        _ValueSpec(
            False,
            [*CODE_WORDS, *"_-" * 10],
            2,
            5,
            _CREDENTIAL_CONTEXTS,
            ("", "$", "your_"),
        ),
        _ValueSpec(
            False, ascii_lowercase, 5, 11, _CREDENTIAL_CONTEXTS, ["", *ascii_uppercase]
        ),
        _ValueSpec(False, _HEX, 7, 64, text_contexts),
        _ValueSpec(False, _HEX + "--", 36, 36, text_contexts),
        _ValueSpec(False, _BASE64, 12, 200, _BENIGN_CONTEXTS),
        _ValueSpec(False, digits, 6, 20, text_contexts),
        _ValueSpec(False, uppercase_words, 2, 6, text_contexts),
        _ValueSpec(False, ascii_uppercase, 12, 30, text_contexts),
        _ValueSpec(False, ascii_lowercase + "-/_.", 6, 40, text_contexts),
        _ValueSpec(
            False,
            [word.capitalize() for word in dictionary] + list(digits),
            2,
            6,
            text_contexts,
        ),
    )
    # When `units` is a string, expand it to a list of characters.
    spec_array = nested_literal(
        [asdict(spec) | {"units": list(spec.units)} for spec in specs],
        f"array<{_VALUE_SPEC_SCHEMA}>",
    )
    spec = col("kind")
    words = nested_literal(list(dictionary), "array<string>")

    def random_int(salt: Column | str, upper_bound: Column) -> Column:
        return pmod(xxhash64(lit(seed), "id", lit(salt)), upper_bound).cast("int")

    def sample_one(salt: Column | str, options: Column) -> Column:
        return options[random_int(salt, size(options))]

    def sample_many(options: Column, first_salt: int, count: Column | int) -> Column:
        return transform(
            sequence(lit(first_salt), lit(first_salt + count - 1)),
            lambda salt: sample_one(salt, options),
        )

    body = sample_many(
        spec["units"],
        0,
        spec["least"] + random_int("length", spec["most"] - spec["least"] + 1),
    )
    context = split(sample_one("context", spec["contexts"]), r"\{\}")
    width = lit(CONTEXT_CHARS)
    return (
        spark.range(num_rows)
        .withColumn("kind", spec_array[(col("id") % len(specs)).cast("int")])
        .select(
            concat(sample_one("prefix", spec["prefixes"]), array_join(body, "")).alias(
                "value"
            ),
            right(
                concat(array_join(sample_many(words, -5, 5), " "), context[0]), width
            ).alias("before"),
            left(
                concat(context[1], array_join(sample_many(words, -10, 5), " ")), width
            ).alias("after"),
            sample_one("path", spec["paths"]).alias("path"),
            spec["is_secret"].alias("is_secret"),
        )
    )
