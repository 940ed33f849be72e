"""Apply allow and block rules to URLs with a sort-merge range join.

Reversing the labels of ``blog.example.org`` gives the key ``org.example.blog.``, so a host and all its
subdomains form a contiguous key interval. Rules and URLs are sorted together. A sweep-line pass then keeps a
stack of the open nested intervals and evaluates each URL against the rules on that stack.

Keys are range-partitioned into roughly equal URL counts, splitting a large host across partitions if needed,
and each rule is replicated to every partition that its interval overlaps. Neither side is broadcast, and a
task holds only the rules of one host and its parent domains at a time.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.llm.arrays import parent_indices, concat_ranges
from tablesieve.llm.batches import Columns, map_batches
from tablesieve.sources.readers import create_local_dataframe

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SAMPLES_PER_RANGE = 20

# Rows with a non-null verdict are rules. ``spread`` is a salt that lets one host's URLs span several partitions.
_EVENT_SCHEMA = "key string, spread bigint, page_id bigint, host string, path string, verdict string"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Rules such as ``("block", "example.org/es/")`` as a table of ``host``, ``path`` and ``verdict``."""
    parsed_rules = [(verdict, *rule.partition("/")) for verdict, rule in rules]
    rows = [
        (host, slash + path, verdict) for verdict, host, slash, path in parsed_rules
    ]
    return create_local_dataframe(
        spark, rows, "host string, path string, verdict string"
    )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _lowercase_host(
        F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit(""))
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def evaluate_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return one row per page: ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest rule
    takes precedence, then the longer host, then block. Unmatched URLs, including null or malformed ones, get
    the ``default`` verdict. Rules without a host or a known verdict are ignored, and a null rule path matches
    every path. Duplicate pages are kept, duplicate rules count once, and either DataFrame may be empty.
    """
    urls_df = pages_df.select(
        _reversed_host_key(url_host("url")).alias("key"),
        F.xxhash64("page_id", "url", F.spark_partition_id()).alias("spread"),
        F.col("page_id").cast("bigint"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    rules_df = rules_df.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _reversed_host_key(_lowercase_host("host")).alias("key"),
        _lowercase_host("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    boundaries = _sample_range_boundaries(
        urls_df, int(pages_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    events_df = urls_df.unionByName(rules_df, allowMissingColumns=True)
    assigned_df = map_batches(
        events_df,
        lambda batches: (
            _assign_range_partitions(batch, boundaries) for batch in batches
        ),
        f"{_EVENT_SCHEMA}, range int",
    )
    sorted_df = assigned_df.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions("key", F.asc_nulls_last("verdict"))
    schema = "page_id bigint, host string, path string, rule string, verdict string"
    return map_batches(
        sorted_df, lambda batches: _sweep_events(batches, default), schema
    )


def _lowercase_host(host: Column | str) -> Column:
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _reversed_host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sample_range_boundaries(
    urls_df: DataFrame, n_partitions: int
) -> list[tuple[str, int]]:
    """Estimate range partition boundaries from a sample. They affect only partitioning, never the verdicts."""
    sample_size = n_partitions * _SAMPLES_PER_RANGE
    sample = (
        urls_df.select("key", "spread")
        .sample(sample_size / max(urls_df.count(), sample_size), seed=0)
        .collect()
    )
    step = max(-(-len(sample) // n_partitions), 1)
    return sorted(map(tuple, sample))[step::step]


def _assign_range_partitions(
    events: pa.RecordBatch, boundaries: list[tuple[str, int]]
) -> Columns:
    """Assign each URL to its partition, and replicate each rule to every partition that its interval overlaps."""

    def get_partition_span(key: str, salt: int | None) -> tuple[int, int]:
        # A rule's exclusive upper bound is its key with the trailing "." replaced by "/", the next ASCII character.
        start, end = ((key,), (key[:-1] + "/",)) if salt is None else ((key, salt),) * 2
        return bisect_right(boundaries, start), bisect_right(boundaries, end)

    spans = list(
        map(get_partition_span, events["key"].to_pylist(), events["spread"].to_pylist())
    )
    first, last = np.array(spans, np.int64).reshape(-1, 2).T
    return [
        *events.take(parent_indices(last - first + 1)).columns,
        concat_ranges(first, last - first + 1),
    ]


@dataclass
class _ActiveHostRules:
    """The rules of a host whose key interval contains the current sweep position."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield (rule length, host length, rule text, verdict) for each rule that matches ``path``."""
        for prefix in {
            path[:length] for length in self.path_lengths
        } & self.verdicts.keys():
            yield len(self.host) + len(prefix), len(
                self.host
            ), self.host + prefix, self.verdicts[prefix]


def _sweep_events(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[Columns]:
    stack: list[_ActiveHostRules] = []
    for events in batches:
        best_matches = []
        columns = (
            events[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns, strict=True):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matching_rules = (
                    rule for host_rules in stack for rule in host_rules.fitting(path)
                )
                best_matches.append(max(matching_rules, default=(None, default))[-2:])
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(key, host))
            stack[-1].add(path, verdict)
        urls = events.filter(events["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        yield [
            *urls.columns,
            [rule for rule, _ in best_matches],
            [verdict for _, verdict in best_matches],
        ]
