"""Quality rules whose limits follow each language and source, with SQL functions alone.

What is usual for code or poetry is unusual for news, so no fixed cutoff suits a mixed corpus. Each
signal's quartiles are taken per language and source from a mergeable quantile sketch (Greenwald and
Khanna, 2001), and a document fails if it lies far outside them. Unlike a cut at some percentile,
this takes nothing from a source that is clean throughout.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    percentile_approx,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from pickmetrics.llm.frames import with_struct_fields
from pickmetrics.llm.text import WORD_PATTERN, extract_words
from pickmetrics.operators.skew import skew_join
from pickmetrics.workspace import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
GROUP_KEYS = ("lang", "source")

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualitySignal:
    """A count per word. ``least_spread`` stands in for a narrower range between the quartiles."""

    name: str
    count: str
    least_spread: float
    has_lower_limit: bool = False

    def value(self) -> Column:
        """The signal of a measured document; null if it has no words."""
        return try_divide(self.count, "n_words")


@dataclass(frozen=True)
class QualityRules:
    """The two fixed base rules, and how the adaptive limits are drawn.

    A limit lies ``spreads`` times the range between the quartiles beyond the nearer one. A source
    with fewer than ``min_group`` documents of a language takes that language's limits, and so rare
    a language takes those of the corpus. Quartiles are off by at most ``1 / accuracy`` in rank.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 3.0
    min_group: int = 50
    accuracy: int = 10_000
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars", 0.5, has_lower_limit=True),
        QualitySignal("symbols", "n_symbols", 0.03),
        QualitySignal("duplicate_lines", "n_dup_lines", 0.015),
        QualitySignal("repeats", "n_repeat_words", 0.1),
    )


def apply_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Documents with the columns of :func:`measure` and :func:`judge`."""
    return evaluate_rules(add_text_counts(docs), rules)


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add five counts of each ``text``, all 0 for a null or blank one.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, those among ``#*$%&|<>``;
    ``n_dup_lines``, the lines with a word that equal an earlier line; and ``n_repeat_words``, the
    words within any run of three that the text has more than once.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counts(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            _let(sort_array(lines), _count_adjacent_duplicates),
            when(size(words) > 3, _count_repeated_words(words)).otherwise(0),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    return with_struct_fields(docs, _let(extract_words(text), counts), COUNT_COLUMNS)


def evaluate_rules(
    measured: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, the ``failed_signals`` that lie outside their limits, and ``kept``.

    ``measured`` has the counts, ``lang`` and ``source``, where null is a value like any other. It
    is written to the shared folder once, so drop the columns that are not needed afterwards. A
    value exactly on a limit passes.
    """
    measured = materialize(measured, "measured")
    values = struct(*(signal.value().alias(signal.name) for signal in rules.signals))
    flagged = measured.withColumn("base_failed", _fails_base_rules(rules))
    rows = flagged.select(struct("*").alias("row"), *GROUP_KEYS, values.alias("values"))

    def name_if_outside(signal: QualitySignal) -> Column:
        value = col("values")[signal.name]
        allowed = col("limits")[signal.name]
        return when((value < allowed["low"]) | (value > allowed["high"]), signal.name)

    failed = array_compact(array(*map(name_if_outside, rules.signals)))
    row = col("row").withField("failed_signals", failed)
    judged = skew_join(
        rows, compute_limits(measured, rules), GROUP_KEYS, "left"
    ).select(row.alias("row"))
    kept = ~col("base_failed") & (size("failed_signals") == 0)
    return judged.select("row.*").withColumn("kept", kept)


def compute_limits(
    measured: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per ``lang`` and ``source``, the ``limits``: a ``low`` and a ``high`` for each signal.

    They are drawn from all documents that pass the base rules. Tasks sketch their own rows and only
    the sketches are shuffled and merged, so the size of a group does not matter.
    """
    sound = measured.filter(~_fails_base_rules(rules))

    def fences(signal: QualitySignal) -> Column:
        quartiles = percentile_approx(signal.value(), [0.25, 0.75], rules.accuracy)
        reach = rules.spreads * greatest(
            quartiles[1] - quartiles[0], lit(signal.least_spread)
        )
        low = quartiles[0] - reach if signal.has_lower_limit else lit(0.0)
        return struct(low.alias("low"), (quartiles[1] + reach).alias("high")).alias(
            signal.name
        )

    drawn = struct(*map(fences, rules.signals))
    trusted = when(F.count("*") >= rules.min_group, drawn)
    of_source = sound.groupBy(*GROUP_KEYS).agg(trusted.alias("of_source"))
    of_language = sound.groupBy("lang").agg(trusted.alias("of_language"))
    nearest = coalesce("of_source", "of_language", sound.agg(drawn).scalar())
    return skew_join(of_source, of_language, ["lang"]).select(
        *GROUP_KEYS, nearest.alias("limits")
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    words = col("n_words")
    repeats = col("n_repeat_words")
    return (words < rules.min_words) | (
        100 * repeats > rules.max_repeat_percent * words
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorts the runs of three words to bring equal ones together, and counts what they cover."""

    def run_at(start: Column) -> Column:
        run = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(run.alias("run"), start.alias("start"))

    def repeated_starts(runs: Column) -> Column:
        def has_twin(run: Column, at: Column) -> Column:
            return run["run"].isin(get(runs, at - 1)["run"], get(runs, at + 1)["run"])

        return sort_array(F.filter(runs, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = transform(
            starts, lambda start, at: least(start - get(starts, at - 1), lit(3))
        )
        return aggregate(added, lit(0), lambda total, count: total + count)

    runs = sort_array(transform(sequence(lit(0), size(words) - 3), run_at))
    return _let(_let(runs, repeated_starts), covered)


def _count_adjacent_duplicates(ordered: Column) -> Column:
    return size(F.filter(ordered, lambda value, at: value == get(ordered, at - 1)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once and not for each element that refers to it."""
    return transform(array(value), body)[0]
