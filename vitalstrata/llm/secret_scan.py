"""Credential detection and masking. The scan uses only Spark SQL functions and requires no shuffle.

A high-recall regex finds candidates: private key blocks, assigned values, and long tokens that do not look like
words. A random forest trained on labelled findings then filters out false positives. Its features cover a
candidate's length, character class transitions, dictionary coverage, document path and surrounding words. The trees
are embedded as a literal and traversed by a SQL expression.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vitalstrata.llm.building_blocks import nested_literal, let, exclusive_prefix_sums
from vitalstrata.session import cached

MASK = "[SECRET]"
CONTEXT_CHARS = 40

_TOKEN_CHAR_CLASS = "[A-Za-z0-9_+/-]"
_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+(?:-----END [A-Z ]{0,30}PRIVATE KEY-----)?"
_URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[^\s:@/]{1,64}:)[^\s:@/]{4,}+(?=@)"
_ASSIGNED_VALUE_PATTERN = r"""(?:(?<=[=:] ?["']?)(?!Bearer )|(?<=Bearer ))[^\s"'`,;<>()=:/][^\s"'`,;<>()]{5,}+"""
_UNUSUAL_TOKEN_PATTERN = rf"(?<!{_TOKEN_CHAR_CLASS})(?![A-Z]?[a-z]*+(?!{_TOKEN_CHAR_CLASS})){_TOKEN_CHAR_CLASS}{{12,}}+(?:\.{_TOKEN_CHAR_CLASS}{{8,}}+){{0,4}}(?:==?(?![\w=]))?"
CANDIDATE_PATTERN = "|".join(
    (
        _PRIVATE_KEY_PATTERN,
        _URL_PASSWORD_PATTERN,
        _ASSIGNED_VALUE_PATTERN,
        _UNUSUAL_TOKEN_PATTERN,
    )
)

# Credential prefixes used by well-known services.
VENDOR_PREFIXES = "AKIA ASIA AIza eyJ ghp_ gho_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp-".split()

# Words commonly found in placeholders and identifiers.
CODE_WORDS = (
    "access account admin api app auth base cache change client code config data default demo dummy enter env example "
    "fake false file get handler here host index insert item key list local manager name none null pass path "
    "placeholder redacted replace request required sample secret server service set string test the todo token true "
    "type user value word your"
).split()

# Context words and path fragments that make a candidate more or less likely to be a credential.
_SECRET_CONTEXT_PATTERN = "pass|pwd|secret|token|key|auth|bearer|credential"
_BENIGN_CONTEXT_PATTERN = r"\b(sha\d*|md5|hash|digest|checksum|commit|revision|uuid|id|etag|version|base64|integrity|example)\b"
_SAMPLE_PATH_PATTERN = "test|spec|fixture|mock|example|sample|readme|docs?/"
_CONFIG_PATH_PATTERN = r"\.env|conf|setting|secret|credential|deploy|\.pem|\.ya?ml"


@dataclass(frozen=True)
class SecretModel:
    """A random forest with maximum depth `depth`, and the dictionary used to compute its features.

    Each tree lists its nodes in preorder. A split node continues to the next node if its `feature` is at most its
    `value`, and to the node at index `above` otherwise. A leaf has only a `value`: its predicted class, 1 or 0.
    """

    trees: Sequence[Sequence[Mapping[str, float]]]
    depth: int
    dictionary: Sequence[str]


def build_corpus_dictionary(docs: DataFrame, size: int = 500) -> list[str]:
    """Return CODE_WORDS plus the corpus's `size` most frequent runs of 3 to 24 lowercase ASCII letters."""
    words_df = docs.select(
        explode(regexp_extract_all("text", lit("[a-z]{3,24}"), 0)).alias("word")
    )
    top_words = (
        words_df.groupBy("word").count().orderBy(desc("count"), "word").take(size)
    )
    return sorted({*CODE_WORDS, *(row["word"] for row in top_words)})


def extract_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per candidate for labelling, with columns doc_id, value, before, after and path."""
    candidates = let(
        _split_on_candidates(col("text")),
        lambda segments: _extract_candidates(segments, col(path)),
    )
    return docs.select("doc_id", inline(candidates))


def train(
    findings: DataFrame,
    dictionary: Sequence[str] = CODE_WORDS,
    max_rows: int = 100_000,
    num_trees: int = 25,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Fit the forest on `findings`: value, before, after and path from `extract_candidates`, plus an is_secret label.

    At most `max_rows` rows are used, sampled by hash. Unlabelled rows are ignored, null strings are treated as empty,
    and duplicate rows are kept. Raises ValueError if there are no labelled findings.
    """
    labelled_df = findings.filter(isnotnull("is_secret")).select(
        "value", "before", "after", "path", "is_secret"
    )
    sample_df = labelled_df.orderBy(
        xxhash64(*labelled_df.columns), *labelled_df.columns
    ).limit(max_rows)
    features = let(
        struct("*"), lambda candidate: _build_features(candidate, dictionary)
    )
    training_df = sample_df.select(
        array_to_vector(features), col("is_secret").cast("double")
    ).toDF("features", "label")
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    with cached(training_df):
        if training_df.isEmpty():
            raise ValueError("There are no labelled findings to learn from")
        forest = classifier.fit(training_df)
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretModel(
        [_parse_tree_nodes(lines, 0) for lines in tree_dumps],
        max_depth,
        tuple(dictionary),
    )


def with_findings(
    docs: DataFrame, model: SecretModel, path: str = "source", min_votes: float = 0.5
) -> DataFrame:
    """Scan each full text and add n_candidates, findings, and masked_text, in which MASK replaces each finding.

    A finding is a candidate classified as a secret by at least a `min_votes` fraction of the trees. It holds the start
    (zero-based) and length in code points, and the vote fraction. Null text has no candidates and stays null; a null
    path is treated as empty. Rows are scanned independently. Input columns are preserved, except that the three added
    columns are replaced if present.
    """
    text = col("row.text")
    added_columns = ("n_candidates", "findings", "masked_text")
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    forest = nested_literal(
        model.trees, "array<array<struct<feature: int, value: double, above: int>>>"
    )
    votes = let(
        forest,
        lambda trees: transform(
            "features", lambda x: _average_tree_votes(trees, model.depth, x)
        ),
    )

    def featurize_candidates(segments: Column) -> Column:
        return transform(
            _extract_candidates(segments, col("row")[path]),
            lambda candidate: _build_features(candidate, model.dictionary),
        )

    def build_findings(scan: Column) -> Column:
        span_lengths = transform(
            scan["values"], lambda value, i: F.length(scan["gaps"][i]) + F.length(value)
        )

        def build_finding(offset: Column, i: Column) -> Column:
            start = offset + F.length(scan["gaps"][i])
            length = F.length(scan["values"][i])
            vote_fraction = scan["votes"][i]
            finding = struct(
                start.alias("start"),
                length.alias("length"),
                vote_fraction.alias("votes"),
            )
            return when(vote_fraction >= min_votes, finding)

        return array_compact(
            transform(exclusive_prefix_sums(span_lengths), build_finding)
        )

    def mask_secrets(scan: Column) -> Column:
        masks = transform(
            scan["votes"], lambda vote_fraction: when(vote_fraction >= min_votes, MASK)
        )
        masked_values = zip_with(
            masks, scan["values"], lambda mask, value: coalesce(mask, value)
        )
        return array_join(
            zip_with(
                scan["gaps"],
                masked_values,
                lambda gap, value: concat_ws("", gap, value),
            ),
            "",
        )

    return (
        docs.select(struct("*").alias("row"))
        .withColumn("pieces", _split_on_candidates(text))
        .withColumn("features", let(col("pieces"), featurize_candidates))
        .select(
            "row",
            struct("pieces.values", "pieces.gaps", votes.alias("votes")).alias("scan"),
        )
        .select(
            *passthrough_columns,
            F.size("scan.values").alias("n_candidates"),
            let(col("scan"), build_findings).alias("findings"),
            when(text.isNotNull(), let(col("scan"), mask_secrets)).alias("masked_text"),
        )
    )


def _split_on_candidates(text: Column) -> Column:
    """Split text into a struct of its n candidates (`values`) and the n + 1 substrings around them (`gaps`)."""
    text = coalesce(text, lit(""))

    def with_gaps(values: Column) -> Column:
        gaps = when(F.size(values) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return struct(values.alias("values"), gaps.alias("gaps"))

    return let(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), with_gaps)


def _extract_candidates(segments: Column, path: Column) -> Column:
    values = segments["values"]
    gaps = segments["gaps"]
    width = lit(CONTEXT_CHARS)

    def build_candidate(value: Column, i: Column) -> Column:
        before = right(concat_ws("", get(values, i - 1), gaps[i]), width)
        after = left(concat_ws("", gaps[i + 1], get(values, i + 1)), width)
        return struct(
            value.alias("value"),
            before.alias("before"),
            after.alias("after"),
            path.alias("path"),
        )

    return transform(values, build_candidate)


def _build_features(candidate: Column, dictionary: Sequence[str]) -> Column:
    value = coalesce(candidate["value"], lit(""))
    before, after, path = (
        lower(coalesce(candidate[name], lit("")))
        for name in ("before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = (
        length,
        match_rate(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
        ),
        match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_rate(r"(.)(?=\1)"),
        match_rate("[0-9]"),
        match_rate("[A-Z]"),
        1
        - F.length(
            regexp_replace(lower(value), _build_dictionary_pattern(dictionary), "")
        )
        / length,
        value.rlike(f"^(?:-----BEGIN|{'|'.join(VENDOR_PREFIXES)})"),
        path.rlike(_SAMPLE_PATH_PATTERN),
        path.rlike(_CONFIG_PATH_PATTERN),
        before.rlike(
            rf"(?:{_SECRET_CONTEXT_PATTERN})\w*(?: is)?\W{{1,5}}$|://[^/\s]+:$"
        ),
        before.rlike(r"""[=:] ?["']?$"""),
        before.rlike(_BENIGN_CONTEXT_PATTERN),
        after.rlike(_BENIGN_CONTEXT_PATTERN),
    )
    return array(*(feature.cast("double") for feature in features))


def _build_dictionary_pattern(dictionary: Sequence[str]) -> str:
    """Build a regex matching the longest word at a position. Grouping by first letter avoids most comparisons."""
    sorted_words = sorted(
        {word.lower() for word in dictionary if word},
        key=lambda word: (word[0], -len(word), word),
    )
    branches = (
        f"{re.escape(first_letter)}(?:{'|'.join(re.escape(word[1:]) for word in words)})"
        for first_letter, words in groupby(sorted_words, key=itemgetter(0))
    )
    return "|".join(branches)


def _parse_tree_nodes(lines: Iterator[str], root_index: int) -> list[dict[str, float]]:
    """Parse the next subtree from a tree's `toDebugString`, where each line is an `If`, `Else` or `Predict`."""
    line = next(lines).strip()
    if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return [{"value": float(line.removeprefix("Predict: "))}]
    left_nodes = _parse_tree_nodes(lines, root_index + 1)
    _ = next(lines)
    right_index = root_index + 1 + len(left_nodes)
    return [
        {"feature": int(split[1]), "value": float(split[2]), "above": right_index},
        *left_nodes,
        *_parse_tree_nodes(lines, right_index),
    ]


def _average_tree_votes(trees: Column, depth: int, features: Column) -> Column:
    def predict(tree: Column) -> Column:
        def descend(node_index: Column, _: Column) -> Column:
            go_left = (
                get(features, tree[node_index]["feature"]) <= tree[node_index]["value"]
            )
            return when(go_left, node_index + 1).otherwise(
                coalesce(tree[node_index]["above"], node_index)
            )

        return tree[aggregate(array_repeat(lit(0), depth), lit(0), descend)]["value"]

    return aggregate(trees, lit(0.0), lambda acc, tree: acc + predict(tree)) / F.size(
        trees
    )
