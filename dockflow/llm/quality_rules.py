"""Rule-based text quality as a short-circuit cascade, in built-in SQL functions only.

Each rule is a condition that rejects a text.  The rules run as the branches
of one CASE expression, so a text that one rule rejects never reaches the
next.  Their order is chosen from a sample: most rejections per second first.
The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_GAP), "")


def word_chars(text: Column) -> Column:
    return F.char_length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))


def n_symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS))


def _dup_lines(text: Column, body: Callable[[Column, Column], Column]) -> Column:
    """``body`` of a text's number of lines with a word, and how many of them equal an earlier one."""
    written = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(written, lambda lines: body(F.size(lines), F.size(lines) - F.size(F.array_distinct(lines))))


def n_dup_lines(text: Column) -> Column:
    return _dup_lines(text, lambda lines, repeated: repeated)


def _covered(starts: Column) -> Column:
    """Words inside the three-word windows that begin at the given ascending places, each word once."""
    gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda here, after: F.coalesce(after - here, F.lit(3)))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + F.least(F.lit(3), gap))


def _repeat_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs again.

    Most texts repeat no window, which the number of distinct hashes shows.
    For the others, each hash is rounded down to a multiple of the number of
    windows and gets the window's place added, so that one sort of plain
    numbers brings equal windows together with their places.
    """
    n = F.size(hashes)

    def window(x: Column) -> Column:
        return x - F.pmod(x, n)

    def counted(placed: Column) -> Column:
        again = F.filter(placed, lambda x, j: (
            window(x).eqNullSafe(window(F.get(placed, j - 1))) | window(x).eqNullSafe(window(F.get(placed, j + 1)))))
        return let(F.sort_array(F.transform(again, lambda x: F.pmod(x, n))), _covered)

    placed = F.sort_array(F.transform(hashes, lambda h, i: window(F.shiftright(h, 1)) + i))
    return F.when(F.size(F.array_distinct(hashes)) == n, F.lit(0)).otherwise(let(placed, counted))


def word_profile(text: Column) -> Column:
    """A struct of ``n_words`` and ``n_repeat_words``.

    The latter counts the words in three-word windows found twice or more in
    the text, the first find included.  Windows are compared by hash.
    """
    def profile(words: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: (
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
        repeated = F.when(F.size(words) < 3, F.lit(0)).otherwise(let(hashes, _repeat_words))
        return F.struct(F.size(words).cast("long").alias("n_words"), repeated.cast("long").alias("n_repeat_words"))

    return let(words_of(text), profile)


@dataclass(frozen=True)
class Rule:
    """``rejects`` gives the rejecting condition for a text column."""

    name: str
    rejects: Callable[[Column], Column]


@dataclass(frozen=True)
class Limits:
    min_words: int = 50
    max_repeat_pct: int = 50
    max_symbol_share: float = 0.02
    max_capital_share: float = 0.3
    max_dup_line_share: float = 0.5


def fails_basics(n_words: Column, n_repeat_words: Column, limits: Limits) -> Column:
    return (n_words < limits.min_words) | (100 * n_repeat_words > limits.max_repeat_pct * n_words)


def further_rules(limits: Limits = Limits()) -> list[Rule]:
    """Full of symbols, shouting, or mostly repeated lines; shares are of the text's characters and lines."""
    return [
        Rule("symbols", lambda text: n_symbols(text) > limits.max_symbol_share * F.char_length(text)),
        Rule("capitals", lambda text: (
            F.regexp_count(text, F.lit(r"\p{Lu}")) > limits.max_capital_share * F.char_length(text))),
        Rule("repeated_lines", lambda text: _dup_lines(
            text, lambda lines, repeated: repeated > limits.max_dup_line_share * lines)),
    ]


def standard_rules(limits: Limits = Limits()) -> list[Rule]:
    """The further rules, and too few words or too many repeated ones."""
    return [
        Rule("few_words", lambda text: F.size(words_of(text)) < limits.min_words),
        Rule("repeated_windows", lambda text: let(word_profile(text), lambda p: (
            fails_basics(p["n_words"], p["n_repeat_words"], limits)))),
        *further_rules(limits),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], text: str = "text", sample_rows: int = 500,
                max_sample_chars: int = 50_000) -> list[Rule]:
    """The rules by rejections per second, highest first, as timed on a bounded sample of texts.

    The sample (at most ``sample_rows`` texts of at most ``max_sample_chars``
    characters) decides only the order in which the rules are tried.
    """
    sample = (docs.select(F.col(text).alias("text")).where(F.char_length("text") <= max_sample_chars)
              .take(sample_rows))
    if not sample:
        return list(rules)
    local = docs.sparkSession.createDataFrame(sample, "text string").coalesce(1)

    def measured(rule: Rule) -> float:
        count = local.agg(F.count_if(rule.rejects(F.col("text"))))
        count.first()  # compiles the expression
        began = time.perf_counter()
        rejected = count.first()[0]
        return (rejected + 0.5) / (time.perf_counter() - began)

    return sorted(rules, key=measured, reverse=True)


def rejected_by(text: Column, rules: list[Rule]) -> Column:
    """Whether some rule rejects the text, tried in the given order up to the first that does (NULL text: as empty)."""
    text = F.coalesce(text, F.lit(""))
    verdict = F.when(rules[0].rejects(text), True)
    for rule in rules[1:]:
        verdict = verdict.when(rule.rejects(text), True)
    return verdict.otherwise(False)


def keep_good_documents(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """The rows whose text passes every rule, with all their columns; repeated rows are judged alike."""
    ordered = order_rules(docs, rules or standard_rules(), text)
    return docs.where(~rejected_by(F.col(text), ordered))


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Per row: the counts behind the basic limits, whether those fail, and the cascade's verdict.

    NULL texts count as empty and fail.  Only ``key`` and the report's own
    columns are returned, so other columns of ``docs`` cannot clash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    ordered = order_rules(docs, further_rules(limits), text)
    failed = fails_basics(F.col("words.n_words"), F.col("words.n_repeat_words"), limits)
    return (docs.select(F.col(key), body.alias("body"), word_profile(body).alias("words"))
            .select(F.col(key), "words.n_words", word_chars(F.col("body")).cast("long").alias("word_chars"),
                    n_symbols(F.col("body")).cast("long").alias("n_symbols"),
                    n_dup_lines(F.col("body")).cast("long").alias("n_dup_lines"), "words.n_repeat_words",
                    failed.alias("base_failed"),
                    F.when(failed, False).otherwise(~rejected_by(F.col("body"), ordered)).alias("kept")))
