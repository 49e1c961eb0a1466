"""License text detection using k-gram matching and diagonal voting.

Each word k-gram in a document is hashed and joined to an index of template k-grams. A hit votes for a diagonal: its
document position minus its template position. An exact copy puts all votes on one diagonal, and each inserted or
deleted word shifts later hits to an adjacent one. Nearby diagonals are therefore merged, and the resulting candidate
span is verified by aligning its words with the template. Only hits are shuffled, never document text.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from tapemill.llm.columns import (
    create_lookup_table,
    unique_column_name,
    lower_ascii,
    extract_matches,
    drop_first,
    text_or_empty,
)
from tapemill.llm.license_templates import TEMPLATES, LicenseTemplate
from tapemill.llm.rows import document_key
from tapemill.operators.distribution import prepare_lookup_table

# Words are runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _split_words(text: Column) -> Column:
    return extract_matches(lower_ascii(text), WORD_PATTERN).alias("words")


def _explode_kgrams(
    words_df: DataFrame, kgram_sizes: Sequence[int], *passthrough_cols: str
) -> DataFrame:
    """Explode ``words`` into one row per start position and k-gram size, with the k-gram and its hash."""
    lookahead = arrays_zip(
        *(
            drop_first(col("words"), offset).alias(f"word_{offset}")
            for offset in range(max(kgram_sizes))
        )
    )
    positions_df = words_df.select(
        *passthrough_cols, posexplode(lookahead).alias("place", "ahead")
    )
    concat_parts = [
        part
        for offset in range(max(kgram_sizes))
        for part in (lit(" "), col(f"ahead.word_{offset}"))
    ]
    stack_args = [
        value
        for size in kgram_sizes
        for value in (lit(size), concat(*concat_parts[1 : 2 * size]))
    ]
    kgrams_df = positions_df.select(
        *passthrough_cols,
        "place",
        stack(lit(len(kgram_sizes)), *stack_args).alias("size", "kgram"),
    )
    return kgrams_df.filter(col("kgram").isNotNull()).withColumn(
        "hash", xxhash64("kgram")
    )


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    kgram_sizes: Sequence[int],
) -> DataFrame:
    records = [
        {**asdict(template), "template": template_id, "k": k}
        for template_id, (template, k) in enumerate(zip(templates, kgram_sizes))
    ]
    templates_df = create_lookup_table(
        spark,
        records,
        "template: int, k: int, label: string, wording: string, min_score: double",
    )
    return templates_df.select("*", _split_words(col("wording")))


def _find_diagonal_hits(
    docs: DataFrame, templates: DataFrame, kgram_sizes: Sequence[int]
) -> DataFrame:
    """Group k-gram hits by document, template and diagonal, discarding hash collisions."""
    index_df = _explode_kgrams(
        templates, kgram_sizes, "template", "k", "min_score"
    ).filter(col("size") == col("k"))
    index_df = index_df.drop("size", "k").withColumnsRenamed(
        {"place": "origin", "kgram": "wanted"}
    )
    hits_df = _explode_kgrams(
        docs.select(document_key(), _split_words(text_or_empty())), kgram_sizes, "doc"
    ).join(prepare_lookup_table(index_df), "hash")
    verified_hit = when(col("kgram") == col("wanted"), struct("origin", "place"))
    diagonal = (col("place") - col("origin")).alias("diagonal")
    diagonals_df = hits_df.groupBy("doc", "template", "min_score", diagonal).agg(
        collect_set(verified_hit).alias("hits")
    )
    return diagonals_df.filter(F.size("hits") > 0)


def _merge_nearby_diagonals(diagonals_df: DataFrame, max_shift: int) -> DataFrame:
    """Merge each diagonal into the one with the most hits within ``max_shift``, except for exact-match templates."""
    neighbor_window = (
        Window.partitionBy("doc", "template")
        .orderBy("diagonal")
        .rangeBetween(-max_shift, max_shift)
    )
    peak_diagonal = F.max(struct(F.size("hits").alias("votes"), "diagonal")).over(
        neighbor_window
    )["diagonal"]
    bands_df = diagonals_df.withColumn(
        "peak", when(col("min_score") < 1, peak_diagonal).otherwise(col("diagonal"))
    )
    return bands_df.groupBy("doc", "template", "peak").agg(
        sort_array(flatten(collect_list("hits"))).alias("hits")
    )


def _align_hits(hits: Column, k: Column) -> Column:
    """Greedily chain hits that advance in both template and text. Return the last hit and total matched word count."""

    def extend_chain(last_hit: Column, hit: Column) -> Column:
        new_matches = least(
            k, hit["origin"] - last_hit["origin"], hit["place"] - last_hit["place"]
        )
        return when(
            new_matches > 0, hit.withField("matched", last_hit["matched"] + new_matches)
        ).otherwise(last_hit)

    return aggregate(hits, hits[0].withField("matched", k), extend_chain)


def _verify_spans(bands_df: DataFrame, templates: DataFrame) -> DataFrame:
    candidates_df = bands_df.join(
        prepare_lookup_table(
            templates.withColumn("length", F.size("words")).drop("words")
        ),
        "template",
    )
    aligned_df = candidates_df.withColumn("last", _align_hits(col("hits"), col("k")))
    start = col("hits")[0]["place"].cast("long")
    end = (col("last.place") + col("k")).cast("long")
    score = col("last.matched") / greatest("length", end - start)
    span = struct(
        start.alias("start"), end.alias("end"), "label", "wording", score.alias("score")
    )
    return aligned_df.filter(score >= col("min_score")).select(
        "doc", span.alias("span")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_shift: int = 6,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, a sorted array of ``(start, end, label, wording, score)``.

    Positions are zero-based word offsets with an exclusive end. Matching ignores ASCII punctuation and case. The score
    is the number of words matched in order, divided by the template length or the span length, whichever is greater.
    Templates shorter than ``k`` words are matched whole, and edits may shift words by up to ``max_shift`` positions.

    Null or empty text yields zero words and an empty array. Duplicate rows each get the spans for their own text,
    without duplicate spans.
    """
    kgram_sizes = [
        min(k, len(re.findall(WORD_PATTERN, template.wording)))
        for template in templates
    ]
    if min(kgram_sizes, default=0) < 1:
        raise ValueError(
            "A scan needs a positive k and at least one template, each with at least one word."
        )
    templates_df = _build_template_table(docs.sparkSession, templates, kgram_sizes)
    bands_df = _merge_nearby_diagonals(
        _find_diagonal_hits(docs, templates_df, sorted(set(kgram_sizes))), max_shift
    )
    join_key = unique_column_name(docs, "doc")
    spans_by_doc = _verify_spans(bands_df, templates_df).groupBy(
        col("doc").alias(join_key)
    )
    licenses_df = spans_by_doc.agg(sort_array(collect_list("span")).alias("licenses"))
    keyed_df = docs.withColumns(
        {
            join_key: document_key(),
            "n_words": regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long"),
        }
    )
    joined_df = keyed_df.drop("licenses").join(
        prepare_lookup_table(licenses_df), join_key, "left"
    )
    return joined_df.withColumn("licenses", coalesce("licenses", array())).drop(
        join_key
    )
