"""Train and apply a model that extracts the main text from HTML pages.

The ensemble predicts the log odds that each DOM node contains main text. Classifying nodes
independently could keep a long user comment while dropping its section. The decoder instead finds the
most likely labelling in which every kept block has kept ancestors and every kept container has a kept block.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.columns import sliced_udf, slices, sanitize_text
from reelmart.llm.pages.boosting import NUM_TREES, Ensemble, fit_ensemble
from reelmart.llm.pages.dom import Forest, parse_pages
from reelmart.llm.pages.features import compute_node_features
from reelmart.llm.pages.layouts import generate_synthetic_pages

MAX_NODES = 100_000
BLOCK_SEPARATOR = "\n\n"
_SLICE_SIZE = 1 << 19


def train_extractor(
    labelled_df: DataFrame,
    max_nodes: int = MAX_NODES,
    num_trees: int = NUM_TREES,
    seed: int = 0,
) -> Ensemble:
    """Fit a model on (html, main_text) rows, with ``main_text`` in the format that ``extract_main_text`` returns.

    Pages are parsed on the executors. A seeded sample of at most ``max_nodes`` nodes is collected to the driver.
    """
    pages_df = labelled_df.select(
        sanitize_text("html").alias("html"),
        sanitize_text("main_text").alias("main_text"),
    )
    nodes_df = pages_df.mapInArrow(
        _label_nodes, "node bigint, is_main boolean, weight double, features binary"
    )
    sample = (
        nodes_df.orderBy(F.xxhash64("node", F.lit(seed))).limit(max_nodes).toArrow()
    )
    if not len(sample):
        raise ValueError("There are no labelled pages to learn from")
    features = np.frombuffer(
        sample["features"].combine_chunks().buffers()[2], np.float32
    ).reshape(len(sample), -1)
    return fit_ensemble(
        features.T.copy(),
        sample["is_main"].to_numpy(),
        sample["weight"].to_numpy(),
        num_trees,
        seed,
    )


def extract_main_text(
    pages_df: DataFrame, model: Ensemble | None = None, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main text, excluding menus, ads, comments and other boilerplate.

    Character references are decoded, whitespace and single line breaks within a block collapse to one space,
    and the trimmed blocks are joined in document order with a blank line. If no model is given, one is trained
    on ``generate_synthetic_pages``. The extraction is a narrow transformation and requires no shuffle.

    Rows are processed independently, including duplicates. A null or empty page, or one without main text,
    yields an empty string. Other columns pass through unchanged, but an existing ``text`` column is overwritten.
    There is no limit on page length or nesting depth, and an empty input returns an empty result.
    """
    model = model or train_extractor(generate_synthetic_pages(pages_df.sparkSession))

    def extract_batch(batch: pa.Array) -> pa.Array:
        forest = parse_pages(batch.to_pylist())
        keep_mask = decode_tree(forest, model.log_odds(compute_node_features(forest)))
        blocks_per_page = (
            compress(forest.texts[page_slice], keep_mask[page_slice])
            for page_slice in forest.pages()
        )
        return pa.array(
            [BLOCK_SEPARATOR.join(filter(None, blocks)) for blocks in blocks_per_page],
            pa.string(),
        )

    return pages_df.withColumn(
        "text",
        sliced_udf(extract_batch, "string", _SLICE_SIZE)(sanitize_text(html_col)),
    )


def decode_tree(forest: Forest, log_odds: np.ndarray) -> list[bool]:
    """Return the per-node keep mask that maximizes the total log odds under the tree constraints.

    The bottom-up pass sets a node's gain to its log odds plus its children's positive gains or, if none is
    positive, its best child's gain. The top-down pass keeps exactly those children of each kept node.
    """
    parents = forest.parent.tolist()
    gains = log_odds.tolist()
    best_child: list[int | None] = [None] * len(parents)
    for node in reversed(range(len(parents))):
        parent = parents[node]
        if best_child[node] is not None:
            gains[node] += min(gains[best_child[node]], 0)
        if parent != node:
            gains[parent] += max(gains[node], 0)
            if best_child[parent] is None or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node

    keep_mask = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        keep_mask[node] = keep_mask[parent] and (
            keep_mask[node] or best_child[parent] == node
        )
    return keep_mask


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per node, labelled positive if its subtree has a main text block. Small pages get higher weights."""
    for batch in batches:
        main_texts = iter(batch["main_text"].to_pylist())
        for html_slice in slices(batch["html"], _SLICE_SIZE):
            pages = html_slice.to_pylist()
            forest, node_ids, is_main_block, weights = parse_pages(pages), [], [], []
            for page, page_slice in zip(pages, forest.pages(), strict=True):
                texts, main_blocks = forest.texts[page_slice], set(
                    next(main_texts).split(BLOCK_SEPARATOR)
                ) - {""}
                node_ids.extend(
                    xxhash.xxh64_intdigest(page.encode()) // 4 + np.arange(len(texts))
                )
                is_main_block += [text in main_blocks for text in texts]
                weights += [(50 / len(texts)) ** 0.5] * len(texts)
            features = [row.tobytes() for row in compute_node_features(forest).T]
            is_main = forest.subtree_sums(np.array(is_main_block)) > 0
            yield pa.record_batch(
                {
                    "node": node_ids,
                    "is_main": is_main,
                    "weight": weights,
                    "features": features,
                }
            )
