"""Heuristic quality rules: a table of thresholds compiled into one projection of Spark built-ins.

The rule types follow Rae et al., "Scaling language models", 2021, appendix A.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import unique_column_name
from evenkeel.functions.rows import any_of, matching_labels
from evenkeel.llm.expressions import let, text_or_empty

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"\A\s*+(?:[•‣◦▪●]|[-*]\s)"
_REPEAT_WINDOW, _HASHED_WORDS = 8, 6

# The most common function words in English, German, French and Spanish.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with be as this by are at from have not",
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als",
    "fr": "de la le et les des en un du une est que pour qui dans au sur par pas avec",
    "es": "de la que el en y los se del las un por con no una su para al es lo",
}

MEASURES = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_stop_words": "words on the stop list, in lower case or with a capital",
    "n_repeat_words": "words inside a run of eight words that the text holds more than once",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier line",
    "n_bullet_lines": "such lines that start with a bullet",
    "n_ellipsis_lines": "such lines that end in an ellipsis",
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of the `MEASURES`, or on its ratio to another.

    Ratios over very few words or lines are noisy, so the rule only applies when the denominator
    is at least ``min_count``.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    min_count: int = 0

    def __post_init__(self):
        if unknown := {self.measure, self.per} - {None, *MEASURES}:
            raise ValueError(f"rule {self.name} names no measure: {', '.join(unknown)}")

    def broken(self, measures: Column) -> Column:
        """Return whether the rule fails. Integer arithmetic avoids rounding and lets 0/0 pass."""
        value = measures[self.measure]
        divisor = measures[self.per] if self.per else F.lit(1)

        def diff_from_bound(bound: float) -> Column:
            exact_bound = Fraction(str(bound))
            return value * exact_bound.denominator - divisor * exact_bound.numerator

        too_low = [] if self.least is None else [diff_from_bound(self.least) < 0]
        too_high = [] if self.most is None else [diff_from_bound(self.most) > 0]
        return (divisor >= self.min_count) & any_of(too_low + too_high)


# Always applied: a text that fails any of these is rejected regardless of the other rules.
BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", most=0.3),
)
RULES = (
    Rule("word_length", "word_chars", per="n_words", least=2.5, most=14),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.02, min_count=50),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9, min_count=4),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3, min_count=4),
)
_ALL_STOP_WORDS = tuple(" ".join(STOP_WORDS.values()).split())


def assess(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = _ALL_STOP_WORDS,
    *,
    text: str = "text",
) -> DataFrame:
    """Add the `MEASURES` columns, ``base_failed``, ``kept`` and ``failed_rules`` (rule names).

    Null or blank text is zero on every measure and fails as too short. There is no maximum length.
    """
    report_col = unique_column_name("report", docs)
    report_df = docs.withColumn(
        report_col, _build_report(text_or_empty(text), rules, stop_words)
    )
    added_cols = report_df.schema[report_col].dataType.names
    return report_df.drop(*added_cols).select("*", f"{report_col}.*").drop(report_col)


def filter_passing(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = _ALL_STOP_WORDS,
    *,
    text: str = "text",
) -> DataFrame:
    """Return the rows that `assess` marks as ``kept``, without adding any columns."""
    return docs.filter(_build_report(text_or_empty(text), rules, stop_words)["kept"])


def _build_report(
    text: Column, rules: Sequence[Rule], stop_words: Iterable[str]
) -> Column:
    def evaluate_rules(measures: Column) -> Column:
        failures = {rule.name: rule.broken(measures) for rule in (*BASE_RULES, *rules)}
        if len(failures) < len(BASE_RULES) + len(rules):
            raise ValueError("every rule needs a name of its own")
        return F.struct(
            *(measures[name].alias(name) for name in MEASURES),
            any_of(failures[rule.name] for rule in BASE_RULES).alias("base_failed"),
            (~any_of(failures.values())).alias("kept"),
            matching_labels(failures).alias("failed_rules"),
        )

    return let(_compute_measures(text, stop_words), evaluate_rules)


def _compute_measures(text: Column, stop_words: Iterable[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, _SYMBOL, "")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate sliding windows (word n-grams).

    Most texts have no duplicates and are ruled out by hashing a prefix of each window. The full
    window strings are only built and sorted for the remaining texts.
    """
    positions = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)

    def get_words(start: Column, offsets: Iterable[int]) -> list[Column]:
        # Spark's slice would copy the whole array for each window.
        return [words[start + offset] for offset in offsets]

    def build_window(start: Column) -> Column:
        window_text = F.concat_ws(" ", *get_words(start, range(_REPEAT_WINDOW)))
        return F.struct(window_text.alias("window"), start.alias("at"))

    hashes = F.transform(
        positions, lambda pos: F.xxhash64(*get_words(pos, range(_HASHED_WORDS)))
    )
    sorted_windows = F.sort_array(F.transform(positions, build_window))
    starts = F.sort_array(let(sorted_windows, _filter_duplicate_windows)["at"])
    return (
        F.when(F.size(words) <= _REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - _REPEAT_WINDOW, 0)
        .otherwise(let(starts, _count_covered_words))
    )


def _filter_duplicate_windows(placed: Column) -> Column:
    """Keep the windows in a sorted array whose text matches the previous or next window."""
    return F.filter(
        placed,
        lambda x, i: x["window"].isin(
            *(F.get(placed, i + offset)["window"] for offset in (-1, 1))
        ),
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows at the given sorted start positions."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
