"""Quality filtering by weak supervision.

Heuristic labeling rules vote good, vote bad or abstain on each document. Rule accuracies are estimated from their
agreement across the corpus, and documents are filtered on their probability of being good, so one unreliable negative
vote does not drop a document. Text metrics are computed once, in a single projection; only the metrics are
materialized and shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    col,
    concat,
    concat_ws,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tapemill.llm.columns import (
    WORD_PATTERN,
    bind_once,
    extract_matches,
    drop_first,
    text_or_empty,
    with_struct_fields,
)
from tapemill.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tapemill.llm.rows import document_key, filter_kept_docs
from tapemill.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Fitting collects one count per vote pattern to the driver, and n rules produce up to 3 ** n patterns.
MAX_RULES = 12

# Very common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it with as was on be by at this have from "
    "der die das und ist nicht mit den von zu ein eine im sich auf für "
    "le la les et des du un une est que qui dans pour pas de au "
    "el los las y en del por con una para es se"
).split()


def _sliding_windows(items: Column, combine, width: int = 1) -> Column:
    """Combine each window of ``REPEAT_WINDOW`` consecutive items into one value by repeatedly doubling the width."""
    if width == REPEAT_WINDOW:
        return F.slice(items, 1, greatest(size(items) - (REPEAT_WINDOW - 1), lit(0)))
    step = min(width, REPEAT_WINDOW - width)
    return bind_once(
        zip_with(items, drop_first(items, step), combine),
        lambda windows: _sliding_windows(windows, combine, width + step),
    )


def _repeated_window_starts(ordered: Column) -> Column:
    """Return the ascending start positions of duplicate windows, given sorted ``(window, start)`` pairs."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        return entry["window"].isin(
            get(ordered, index - 1)["window"], get(ordered, index + 1)["window"]
        )

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    covered_counts = zip_with(
        starts,
        drop_first(starts, 1),
        lambda start, next_start: least(next_start - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(covered_counts, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in windows that repeat within the text. A hash precheck skips the exact count for most texts."""
    hashes = _sliding_windows(words, lambda left, right: xxhash64(left, right))
    has_duplicate_hashes = bind_once(
        hashes, lambda values: size(array_distinct(values)) < size(values)
    )
    windows = _sliding_windows(words, lambda left, right: concat(left, lit(" "), right))
    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return when(
        has_duplicate_hashes,
        bind_once(
            bind_once(sort_array(indexed_windows), _repeated_window_starts),
            _count_covered_words,
        ),
    ).otherwise(0)


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_distinct_stop_words": size(array_intersect(words, lit(STOP_WORDS))),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_marks": regexp_count(text, lit(r"\p{Punct}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        extract_matches(text, WORD_PATTERN),
        lambda words: bind_once(
            lines_with_words, lambda lines: build_metrics(words, lines)
        ),
    )


def labeling_rule(is_good: Column, is_bad: Column) -> Column:
    """Build a rule that votes ``BAD`` if ``is_bad``, ``GOOD`` if only ``is_good``, and ``ABSTAIN`` otherwise."""
    return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return the default labeling rules. Each abstains between its thresholds or when there is too little data."""
    n_words = col("n_words")
    n_stop_words = col("n_distinct_stop_words")
    mean_word_length = try_divide("word_chars", "n_words")
    # In prose, vocabulary size grows at least as fast as the square root of the word count.
    lexical_diversity = try_divide("n_distinct_words", sqrt(n_words))

    def ratio_rule(
        numerator: str, denominator: str, good_threshold: float, bad_threshold: float
    ) -> Column:
        return labeling_rule(
            try_divide(numerator, denominator) <= good_threshold,
            try_divide(numerator, denominator) > bad_threshold,
        )

    return {
        "symbols": ratio_rule("n_symbols", "n_words", 0.02, 0.1),
        "marks": ratio_rule("n_marks", "n_words", 0.35, 0.5),
        "capitals": ratio_rule("n_capitals", "word_chars", 0.1, 0.3),
        "repeated_lines": ratio_rule("n_dup_lines", "n_lines", 0.1, 0.3),
        "repeated_passages": ratio_rule("n_repeat_words", "n_words", 0.1, 0.3),
        "word_length": labeling_rule(
            mean_word_length.between(3, 8), ~mean_word_length.between(2, 12)
        ),
        "stop_words": labeling_rule(
            n_stop_words >= 3, (n_stop_words < 2) & (n_words >= 50)
        ),
        "variety": labeling_rule(
            lexical_diversity >= 3, (lexical_diversity < 2) & (n_words >= MIN_WORDS)
        ),
    }


def fit_quality_model(votes_df: DataFrame, num_rules: int) -> LabelModel:
    """Fit the label model on ``votes``. Duplicate texts are counted once so that they cannot bias the fit."""
    pattern_counts = (
        votes_df.groupBy("votes").agg(count_distinct("doc.text_hash")).collect()
    )
    return fit_label_model(
        {tuple(votes): num_texts for votes, num_texts in pattern_counts}, num_rules
    )


def _with_quality_scores(
    docs: DataFrame, rules: Mapping[str, Column] | None, threshold: float
) -> DataFrame:
    rules = default_rules() if rules is None else rules
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be between 1 and {MAX_RULES} rules.")
    metrics_df = with_struct_fields(
        docs.select(document_key(), "text"), _compute_text_metrics(text_or_empty())
    ).drop("text")
    votes_df = materialize(metrics_df.withColumn("votes", array(*rules.values())))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    quality = fit_quality_model(votes_df, len(rules)).probability(col("votes"))
    return votes_df.withColumns(
        {
            "base_failed": base_failed,
            "quality": quality,
            "kept": ~base_failed & (quality >= threshold),
        }
    )


def score_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the text metrics, ``votes``, ``base_failed``, ``quality`` and ``kept`` for each input row.

    ``quality`` is the posterior probability that the text is good, and ``votes`` holds 1, 0 or -1 for each rule. A row
    is kept if its quality is at least ``threshold``, unless it has fewer than 20 words or more than 30% of its words
    are in repeated 8-word windows (``base_failed``). Null or empty text gets 0 for every metric and fails. Duplicate
    rows get identical results.
    """
    return (
        _with_quality_scores(docs, rules, threshold)
        .select(col("doc.id").alias("doc_id"), "*")
        .drop("doc")
    )


def drop_low_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, including duplicates, with all columns unchanged."""
    return filter_kept_docs(docs, _with_quality_scores(docs, rules, threshold))
