"""Quality rules: a table of thresholds, compiled into built-in expressions over one scan of the texts."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.documents import WORD_PATTERN, sanitize_text, row_struct

SYMBOL = r"[#*$%&|<>]"
BULLET_START = r"^\s*[-*•‣▪◦]\s"
REPEAT_NGRAM_SIZE = 3

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one of `COUNTS`, or on its ratio to the count `per`. A ratio to 0 is 0."""

    name: str
    count: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")

    def __post_init__(self) -> None:
        if self.count not in COUNT_COLUMNS or self.per not in (None, *COUNT_COLUMNS):
            raise ValueError(
                f"rule {self.name} must be made of the counts {', '.join(COUNT_COLUMNS)}"
            )

    def is_broken(self) -> Column:
        value = (
            F.coalesce(F.try_divide(self.count, self.per), F.lit(0))
            if self.per
            else F.col(self.count)
        )
        return ~value.between(float(self.at_least), float(self.at_most))


DEFAULT_RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Per row: `doc_id`, the `COUNTS`, the names of the `failed_rules`, and `kept` if there are none.

    Words are divided by ASCII white space, and only lines with a word are counted. `n_dup_lines`
    are equal to an earlier line; `n_repeat_words` lie in a three-word window that the text has more
    than once. A stop word counts in lower case or with a capital initial, so shouting has few.

    A null or empty text has all counts 0. A text of n words costs O(n log n). Null and repeated ids
    are rows like any other, extra columns are ignored, and an empty table gives an empty result.
    """
    return _with_quality(docs.select("doc_id", "text"), rules, stop_words).select(
        "row.doc_id", "quality.*"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows of `docs`, with all their columns, that `assess_quality` keeps. There is no shuffle."""
    return _with_quality(docs, rules, stop_words).filter("quality.kept").select("row.*")


def _with_quality(
    docs: DataFrame, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("sorted_windows")),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(BULLET_START))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
    }
    # Each array is a column of its own, so that the lambdas index it instead of rebuilding it per item.
    counted = (
        docs.select(row_struct(), sanitize_text().alias("text"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("windows", _window_hashes(words))
        .withColumn("sorted_windows", _sort_windows_if_repeated(F.col("windows")))
        .select(
            "row", *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )
    )
    failed = F.array_compact(
        F.array(*(F.when(rule.is_broken(), rule.name) for rule in rules)).cast(
            "array<string>"
        )
    )
    quality = F.struct(
        *COUNT_COLUMNS,
        failed.alias("failed_rules"),
        (F.size(failed) == 0).alias("kept"),
    )
    # A filter on the verdict is not pushed through a generator, so it cannot inline those arrays.
    return counted.select("row", F.explode(F.array(quality)).alias("quality"))


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each run of `REPEAT_WINDOW` words, in text order."""
    firsts = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_NGRAM_SIZE + 1, F.lit(0))
    )
    return F.transform(
        firsts,
        lambda word, at: F.xxhash64(
            word, *(words[at + i] for i in range(1, REPEAT_NGRAM_SIZE))
        ),
    )


def _sort_windows_if_repeated(windows: Column) -> Column:
    """The windows with their starts, equal ones side by side. Most texts have no repeat, and get null."""
    placed = F.transform(
        windows, lambda window, at: F.struct(window.alias("window"), at.alias("start"))
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(placed)
    )


def _count_repeated_words(ordered: Column) -> Column:
    def has_twin(item: Column, at: Column) -> Column:
        return (item.window == F.get(ordered, at - 1).window) | (
            item.window == F.get(ordered, at + 1).window
        )

    starts = F.filter(ordered, has_twin).start
    covered = F.transform(
        starts, lambda start: F.sequence(start, start + REPEAT_NGRAM_SIZE - 1)
    )
    return F.when(ordered.isNull(), 0).otherwise(
        F.size(F.array_distinct(F.flatten(covered)))
    )
