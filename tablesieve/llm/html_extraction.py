"""Extract the main text of web pages by tag-path ratios (Wu et al., "Web news extraction via path ratios", 2013).

Article paragraphs share a tag path that accumulates long, punctuated text, whereas menus and teasers
have many nodes with little text or punctuation. Scoring paths rather than nodes keeps a one-word
paragraph with its siblings. Smoothing raises the scores of headings, lists and quotes that are close
to paragraphs in the DOM tree. Pages are processed independently, so no shuffle is needed.
"""

import heapq
import math
import os.path
import re
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.llm.batches import Columns, map_text_batches
from tablesieve.llm.html_blocks import Block, TagPath, split_blocks

DEFAULT_THRESHOLD = 0.05

_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？،؟।]")

# Weight applied to the ratios of paths outside an <article> or <main> element.
_OUTSIDE_ARTICLE_WEIGHT = 0.25

# The top-scoring paths propagate their ratios to others through a Gaussian kernel over tree distance. A layout
# step costs 1, or less inside an article element, and any difference in prose elements adds a small fixed cost.
_MAX_SMOOTHING_PATHS = 8
_SIGMA = 1.25
_ARTICLE_STEP_COST = 0.4
_PROSE_STEP_COST = 0.25


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Apply ``extract_page_text`` to each row's full ``html`` and return ``page_id``, ``url`` and ``text``.

    Null or empty HTML yields empty text. Null ids, null URLs and duplicate rows are preserved.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return [
            batch["page_id"],
            batch["url"],
            [
                extract_page_text(page or "", threshold)
                for page in batch["html"].to_pylist()
            ],
        ]

    input_df = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    return map_text_batches(
        input_df, extract_batch, "page_id bigint, url string, text string", text="html"
    )


def extract_page_text(page: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return the blocks, one per line, whose path score exceeds ``threshold`` times the page's highest score."""
    blocks = split_blocks(page)
    scores = score_paths(blocks)
    cutoff = threshold * max(scores.values(), default=0)
    return "\n".join(block.text for block in blocks if scores[block.path] > cutoff)


def score_paths(blocks: Sequence[Block]) -> dict[TagPath, float]:
    """Score each path as the product of its smoothed ratios, penalized by its link density."""
    blocks_by_path: dict[TagPath, list[Block]] = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    ratios = {
        path: _compute_path_ratios(
            nodes, 1 if path.in_article else _OUTSIDE_ARTICLE_WEIGHT
        )
        for path, nodes in blocks_by_path.items()
    }
    top_paths = heapq.nlargest(
        _MAX_SMOOTHING_PATHS, ratios, key=lambda path: math.prod(ratios[path])
    )

    def score_path(path: TagPath) -> float:
        similarities = {
            top_path: _path_similarity(path, top_path) for top_path in top_paths
        }
        weighted_ratios = (
            [weight * ratio for ratio in ratios[top_path]]
            for top_path, weight in similarities.items()
        )
        smoothed = map(max, ratios[path], *weighted_ratios)
        link_density = sum(node.link_chars for node in blocks_by_path[path]) / sum(
            len(node.text) for node in blocks_by_path[path]
        )
        return math.prod(smoothed) * max(1 - link_density, 0) ** 2

    return {path: score_path(path) for path in blocks_by_path}


def _compute_path_ratios(nodes: Sequence[Block], weight: float) -> list[float]:
    """Return a path's weighted non-link character and punctuation counts, in total and per node.

    Each node is assumed to end a sentence, so it contributes at least one punctuation mark.
    """
    n_chars = sum(max(len(node.text) - node.link_chars, 0) for node in nodes)
    n_punctuation = sum(
        max(len(_PUNCTUATION_PATTERN.findall(node.text)), 1) for node in nodes
    )
    return [
        weight * value
        for value in (
            n_chars,
            n_chars / len(nodes),
            n_punctuation,
            n_punctuation / len(nodes),
        )
    ]


def _path_similarity(path: TagPath, other: TagPath) -> float:
    if path.in_article != other.in_article:
        return 0.0
    steps = (
        len(path.layout)
        + len(other.layout)
        - 2 * len(os.path.commonprefix([path.layout, other.layout]))
    )
    distance = steps * (
        _ARTICLE_STEP_COST if path.in_article else 1
    ) + _PROSE_STEP_COST * (path.prose != other.prose)
    return math.exp(-((distance / _SIGMA) ** 2) / 2)
