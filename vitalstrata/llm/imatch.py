"""I-Match fingerprints with lexicon randomisation, using only Spark SQL functions.

The lexicon contains the terms with mid-range inverse document frequency (IDF): common terms are uninformative and
rare terms are noise. A signature is the hash of a document's sorted, distinct lexicon terms (Chowdhury et al.,
"Collection statistics for fast duplicate document detection", 2002). Changing one term changes the signature, so
extra signatures are computed over random subsets of the lexicon, most of which exclude that term (Kolcz et al.,
"Improved robustness of signature-based near-replica detection via lexicon randomization", 2004).
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    lit,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vitalstrata.llm.building_blocks import broadcast_if_small, count_below, let
from vitalstrata.session import materialize

# Maps N to the number of subsets sampling 1 in N terms. Dense subsets cover short texts; sparse ones tolerate edits to long texts.
_SUBSETS_OF_ONE_IN = {16: 7, 64: 12, 256: 12, 1024: 6, 4096: 6, 16384: 6, 65536: 6}
SUBSET_SHARES = tuple(
    1 / inverse_rate
    for inverse_rate, num_subsets in _SUBSETS_OF_ONE_IN.items()
    for _ in range(num_subsets)
)


def build_lexicon(
    docs: DataFrame, min_idf: float = 1.0, max_idf: float = 10.0
) -> DataFrame:
    """Return the terms whose IDF in `docs`, ln(row count / document frequency), is between `min_idf` and `max_idf`.

    The only output column is `term`, a 64-bit hash. Regardless of corpus size, the lexicon has at most exp(max_idf)
    times the average number of terms per document. All rows are counted, including duplicates and nulls. Empty input
    produces an empty lexicon.
    """
    num_docs = docs.count()
    doc_freq_df = (
        docs.select(explode(_hash_terms("text")).alias("term")).groupBy("term").count()
    )
    lexicon_df = doc_freq_df.filter(
        col("count").between(
            num_docs * math.exp(-max_idf), num_docs * math.exp(-min_idf)
        )
    )
    return materialize(lexicon_df.select("term"))


def with_signatures(
    docs: DataFrame,
    lexicon_df: DataFrame,
    subset_fractions: Sequence[float] = SUBSET_SHARES,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Replace `text` with `signatures`: one for the full lexicon, then one per entry of `subset_fractions`.

    Terms are placed on a seeded hash ring, and the random subsets are consecutive ranges of that ring. Each fraction
    must be at most 1, and subsets overlap only if the fractions sum to more than 1. A signature is null if its subset
    contains none of the document's terms.

    A document with no lexicon terms uses its text hash as the first signature, so it matches only exact duplicates.
    Null text is treated as empty. Rows are deduplicated on `key` and text, with null-safe key comparison. Other
    columns are preserved, except for an existing `signatures` column. Empty input produces empty output. No shuffle
    is needed if `docs` is partitioned by a column of `key` and the lexicon is broadcast.
    """
    text = coalesce("text", lit(""))
    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("text", "signatures") and name not in key
    ]
    group_cols = [f"key_{i}" for i in range(len(key))] + ["text_hash"]
    tokenized_df = docs.select(
        struct("*"), *key, xxhash64(text), _hash_terms(text)
    ).toDF("row", *group_cols, "terms")
    payload = struct(*(col("row")[name].alias(name) for name in passthrough_cols))
    # Keep the passthrough columns only on each document's first term row.
    terms_df = tokenized_df.select(
        *group_cols,
        payload.alias("row"),
        posexplode_outer("terms").alias("place", "term"),
    )
    terms_df = terms_df.withColumn(
        "row", when(coalesce("place", lit(0)) == 0, col("row"))
    )
    ring_df = lexicon_df.select("term", xxhash64("term", lit(seed)).alias("spot"))
    grouped_df = (
        terms_df.join(broadcast_if_small(ring_df), "term", "left")
        .filter("spot IS NOT NULL OR row IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            first("row", ignorenulls=True).alias("row"),
            sort_array(collect_list("spot")).alias("spots"),
        )
    )
    full_signature = coalesce(_hash_subset(col("spots")), "text_hash")
    signatures = concat(
        array(full_signature),
        transform(_split_hash_ring(col("spots"), subset_fractions), _hash_subset),
    )
    return grouped_df.select(*group_cols[:-1], "row.*", signatures).toDF(
        *key, *passthrough_cols, "signatures"
    )


def signature_similarity(signatures: Column, other_signatures: Column) -> Column:
    """Return the fraction (0 to 1) of matching signatures, over the subsets where either document has a term."""
    matches = zip_with(
        signatures, other_signatures, lambda left, right: when(left == right, 1)
    )
    coalesced = zip_with(
        signatures, other_signatures, lambda left, right: coalesce(left, right)
    )
    return size(array_compact(matches)) / size(array_compact(coalesced))


def format_signatures(signatures: Column) -> Column:
    """Format signatures as colon-separated hex strings. Null signatures are left blank."""
    return lower(
        array_join(
            transform(signatures, lambda signature: lpad(F.hex(signature), 16, "0")),
            ":",
            "",
        )
    )


def _hash_terms(text: Column | str) -> Column:
    """Return the hashes of the distinct lowercased alphanumeric tokens in `text`."""
    tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(transform(tokens, lambda term: xxhash64(term)))


def _split_hash_ring(spots: Column, subset_fractions: Sequence[float]) -> Column:
    """Split sorted hash ring positions into consecutive ranges sized by `subset_fractions`, with one search per boundary."""
    boundaries = [
        divmod(round(cumulative * 2**64), 2**64)
        for cumulative in accumulate(subset_fractions, initial=0)
    ]
    wrap_counts = lit([wrap_count for wrap_count, _ in boundaries])
    boundary_hashes = array(
        *(lit(offset - 2**63).cast("long") for _, offset in boundaries)
    )

    def split_ranges(hashes: Column) -> Column:
        def slice_range(offsets: Column, i: Column) -> Column:
            length = (
                offsets[i + 1]
                - offsets[i]
                + (wrap_counts[i + 1] - wrap_counts[i]) * size(hashes)
            )
            return F.slice(
                when(
                    wrap_counts[i + 1] > wrap_counts[i], concat(hashes, hashes)
                ).otherwise(hashes),
                offsets[i] + 1,
                length,
            )

        subset_indices = lit(list(range(len(subset_fractions)))).cast("array<int>")
        boundary_offsets = transform(
            boundary_hashes, lambda boundary: count_below(hashes, boundary)
        )
        return let(
            boundary_offsets,
            lambda offsets: transform(
                subset_indices, lambda i: slice_range(offsets, i)
            ),
        )

    return let(spots, split_ranges)


def _hash_subset(spots: Column) -> Column:
    return when(size(spots) > 0, xxhash64(spots))
