"""Apply document quality rules and block hosts with high failure rates.

Metrics are computed once per text, in the JVM. Failures are counted per host, and each host's failure rate
is shrunk towards the corpus rate using a beta prior fitted to all hosts. A few bad pages therefore do not
block a small host, while a large spam host is dropped entirely, including pages that pass the rules.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import column
from tablesieve.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    drop_documents,
)
from tablesieve.operators.joins import lookup
from tablesieve.sources.scratch import stage

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Bounds on prior strength, in documents. The minimum matches a uniform prior; the maximum applies if hosts do not differ.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. The first two define the base rules.

    A host is blocked if its smoothed failure rate is above ``max_host_rate`` and also exceeds the corpus
    rate by ``min_host_excess``, since a host that is no worse than the others carries no quality signal.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_dup_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2, 15)
    max_host_rate: float = 0.5
    min_host_excess: float = 0.1

    def base_failures(self) -> dict[str, Column]:
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the metric columns."""
        n_words = F.col("n_words")
        min_length, max_length = self.mean_word_length
        return self.base_failures() | {
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "repeated_lines": F.col("n_dup_lines")
            > self.max_dup_line_share * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, given by its mean and its strength as a pseudo-count of documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_counts: DataFrame) -> "BetaPrior":
        """Fit a beta-binomial model to per-host ``n_docs`` and ``n_failed`` by the method of moments."""
        n_docs = F.col("n_docs").cast("double")
        n_failed = F.col("n_failed").cast("double")
        n_hosts, total_docs, total_failed, sum_sq_sizes, weighted_sum_sq_rates = (
            host_counts.agg(
                F.count("*"),
                F.sum(n_docs),
                F.sum(n_failed),
                F.sum(n_docs * n_docs),
                F.sum(n_failed * n_failed / n_docs),
            ).first()
        )
        mean = total_failed / total_docs if n_hosts else 0.0
        if n_hosts < 2 or total_docs == n_hosts or mean in (0, 1):
            return cls(mean, _STRONGEST_PRIOR)
        chi_square = (weighted_sum_sq_rates - total_failed * mean) / (mean * (1 - mean))
        correlation = (chi_square - (n_hosts - 1)) / (
            total_docs - sum_sq_sizes / total_docs - (n_hosts - 1)
        )
        strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
        return cls(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.strength * self.mean) / (n_docs + self.strength)


def evaluate_documents(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each input row's metrics, first ``failed_rule``, host block status, and ``kept`` flag.

    ``host`` is a column name or expression for the domain. A document is kept if it passes every rule and its host
    is not blocked. Null and empty texts have all-zero metrics and fail as too short. Only the document rules apply
    when the host is null. Duplicate rows each count towards their host, and empty input gives empty output.
    """
    host = _to_host_column(host)
    failed_rule = F.coalesce(
        *[F.when(condition, name) for name, condition in rules.failures().items()]
    )
    metrics_df = stage(
        docs.select(
            document_key(host).alias("key"),
            host.alias("host"),
            compute_text_metrics(F.col("text")).alias("measures"),
        )
        .select("key", "host", "measures.*")
        .withColumn("failed_rule", failed_rule)
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    is_too_short, is_repetitive = rules.base_failures().values()
    return lookup(metrics_df, evaluate_hosts(metrics_df, rules), ["host"]).select(
        "key.doc_id",
        *QUALITY_METRICS,
        (is_too_short | is_repetitive).alias("base_failed"),
        (F.isnull("failed_rule") & ~is_blocked).alias("kept"),
        "failed_rule",
        "host",
        "host_rate",
        is_blocked.alias("host_blocked"),
        "key",
    )


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each host's smoothed failure rate and block status from the ``host`` and ``failed_rule`` columns."""
    host_counts = stage(
        metrics_df.where(F.isnotnull("host"))
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count("failed_rule").alias("n_failed"))
    )
    prior = BetaPrior.fit(host_counts)
    rate = prior.shrink(F.col("n_failed"), F.col("n_docs"))
    threshold = max(rules.max_host_rate, prior.mean + rules.min_host_excess)
    return host_counts.select(
        "host", rate.alias("host_rate"), (rate > threshold).alias("host_blocked")
    )


def drop_low_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all their columns."""
    return drop_documents(
        docs,
        evaluate_documents(docs, host, rules).where(~F.col("kept")),
        _to_host_column(host),
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of ``QUALITY_METRICS`` and ``n_lines`` for a whole text, ignoring lines without words."""
    text = F.coalesce(text, F.lit(""))
    tokenized = F.struct(
        F.array_remove(F.split(text, WHITESPACE_PATTERN), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def build_metrics(tokens: Column) -> Column:
        words, lines = tokens["words"], tokens["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    return _let(tokenized, build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by sliding windows that occur more than once.

    Identical windows have identical hashes, so a hash check rules out most texts without sorting. For the
    rest, the windows themselves are sorted so that duplicates are adjacent.
    """
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, i: (window["words"] == F.get(sorted_windows, i - 1)["words"])
            | (window["words"] == F.get(sorted_windows, i + 1)["words"]),
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    windows = F.transform(F.sequence(F.lit(1), n_windows), build_window)
    repeated_starts = F.sort_array(
        _let(F.sort_array(windows), find_duplicates)["start"]
    )
    return (
        F.when(n_windows < 2, 0)
        .when(
            F.size(F.array_distinct(_hash_word_windows(words, REPEAT_WINDOW)))
            == F.size(words),
            0,
        )
        .otherwise(_let(repeated_starts, count_covered_words))
    )


def _hash_word_windows(words: Column, width: int) -> Column:
    """Hash the window of up to ``width`` words starting at each word by combining two half-width windows."""
    if width == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        return F.zip_with(
            half_hashes,
            F.slice(half_hashes, width // 2 + 1, F.size(half_hashes)),
            lambda a, b: F.xxhash64(a, b),
        )

    return _let(_hash_word_windows(words, width - width // 2), combine_halves)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Used directly in a lambda, it is re-evaluated per element."""
    return F.transform(F.array(value), body)[0]


def _to_host_column(host: str | Column) -> Column:
    return (column(host) if isinstance(host, str) else host).cast("string")
