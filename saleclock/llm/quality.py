"""Threshold-based text quality rules, compiled into a single projection of Spark built-ins.

The rules follow those published with Gopher (Rae et al., 2021). Each text is split once and the
result is reused across counts. No shuffle or Python UDF is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from saleclock.llm.columns import text_or_empty, split_words

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by are this have".split(),
    *"der die und den von zu das mit sich des auf für ist nicht ein eine".split(),
    *"de la le et les en un du une que est pour dans qui".split(),
    *"el y los las se del por con no una para".split(),
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_letterless_words",
    "n_doubled_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one of the `COUNT_COLUMNS`, or on its ratio to another.

    Ratios are unreliable for short texts, so texts with fewer than `from_words` words always pass.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def broken(self, counts: Column) -> Column:
        """Return true if the rule is violated, else false or null (e.g. on division by zero)."""
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        out_of_bounds = (value < lit(self.at_least)) | (value > lit(self.at_most))
        return out_of_bounds & (counts["n_words"] >= self.from_words)


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "word_length",
        "word_chars",
        per="n_words",
        at_least=3,
        at_most=12,
        from_words=30,
    ),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", at_least=0.02, from_words=50
    ),
    QualityRule(
        "letterless_words",
        "n_letterless_words",
        per="n_words",
        at_most=0.4,
        from_words=30,
    ),
    QualityRule("doubled_words", "n_doubled_words", per="n_words", at_most=0.3),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3, from_words=50
    ),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS`, the `broken_rules` names and a `kept` flag per row.

    Texts are never truncated. A null text is treated as empty, so all its counts are 0. Rows are
    evaluated independently, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    assessment = _evaluate_rules(text_or_empty(), rules, stop_words)
    assessed_df = docs.select("doc_id", inline(array(assessment)))
    return assessed_df.withColumn("kept", size("broken_rules") == 0)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, with all columns unchanged."""
    return docs.where(
        size(_evaluate_rules(text_or_empty(), rules, stop_words)["broken_rules"]) == 0
    )


def _evaluate_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        rule_names = array(*[when(rule.broken(counts), rule.name) for rule in rules])
        violations = array_compact(rule_names.cast("array<string>")).alias(
            "broken_rules"
        )
        return struct(*[counts[name].alias(name) for name in COUNT_COLUMNS], violations)

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    split_text = struct(split_words(text).alias("words"), lines.alias("lines"))
    return _evaluate_once(
        _evaluate_once(
            split_text,
            lambda x: _compute_text_counts(text, x["words"], x["lines"], stop_words),
        ),
        apply_rules,
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_if(items: Column, condition: Callable) -> Column:
        return size(F.filter(items, condition))

    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _evaluate_once(_windows(words), _count_words_in_repeats),
        "n_stop_words": count_if(words, lambda word: word.isin(stop_word_forms)),
        "n_letterless_words": count_if(words, lambda word: ~word.rlike(r"\p{L}")),
        "n_doubled_words": count_if(words, lambda word, i: word == get(words, i - 1)),
        "n_lines": size(lines),
        "n_bullet_lines": count_if(
            lines, lambda line: _first_char(line).isin("-", "*", "•")
        ),
        "n_ellipsis_lines": count_if(lines, _ends_with_ellipsis),
    }
    return struct(*[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS])


def _first_char(line: Column) -> Column:
    return substring(ltrim(line), 1, 1)


def _ends_with_ellipsis(line: Column) -> Column:
    return substring(line, -8, 8).rlike(r"(\.\.\.|…)\s*$")


def _windows(words: Column) -> Column:
    def build_ngram(word: Column, start: Column) -> Column:
        return concat_ws(
            " ", word, *[words[start + offset] for offset in range(1, REPEAT_WINDOW)]
        )

    n_windows = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    return transform(F.slice(words, 1, n_windows), build_ngram)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting makes the duplicates adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_window, next_window = (
                get(sorted_entries, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return sort_array(F.filter(sorted_entries, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    entries = transform(windows, lambda x, i: struct(x.alias("window"), i.alias("at")))
    all_distinct = size(array_distinct(windows)) == size(windows)
    starts = _evaluate_once(sort_array(entries), find_duplicate_starts)
    return when(all_distinct, 0).otherwise(_evaluate_once(starts, count_covered_words))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`; Spark would otherwise recompute it in lambdas."""
    return transform(array(value), func)[0]
