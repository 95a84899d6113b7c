"""Feature extraction for DOM nodes. No feature depends on the language or quality of the text."""

from itertools import chain

import numpy as np

from reelmart.llm.pages.dom import Forest
from reelmart.llm.pages.markup import CUE_BITS, KIND_IDS


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix of shape (num_features, num_nodes).

    Features cover a node's tag, attribute keywords, depth and siblings, plus density statistics for its
    own subtree and those of its parent, its grandparent, its nearest ancestors with content and
    boilerplate cues, and the branch where its path diverges from the headline's.
    """
    parent = forest.parent
    depth = forest.depth
    subtree_sums = forest.subtree_sums
    node = np.arange(len(parent))
    root = forest.nearest(depth == 0)
    own_chars = np.fromiter(map(len, forest.texts), np.int64, len(node))
    own_prose = own_chars - forest.link_chars
    chars = subtree_sums(own_chars)
    prose = subtree_sums(own_prose)
    blocks = subtree_sums(own_chars > 0)
    is_content = forest.cues & CUE_BITS["content"] > 0
    boilerplate_cues = forest.cues & ~CUE_BITS["content"]
    content_ancestor = forest.nearest(is_content)
    boilerplate_ancestor = forest.nearest(boilerplate_cues > 0)

    def sum_children(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * (depth > 0), len(node))

    # The core node has the most cue-weighted prose (non-link text) in its children. The headline is the best h1, or the core.
    cue_weight = np.where(
        boilerplate_cues[boilerplate_ancestor] > 0, 0.02, 1
    ) * np.where(is_content[content_ancestor], 4, 1)
    direct_prose = sum_children(own_prose)
    core = _argmax_per_page(direct_prose * cue_weight, root)
    is_h1 = forest.kind == KIND_IDS["headline"]
    headline = _argmax_per_page(
        is_h1 * (1 + np.minimum(prose, 30) * cue_weight) + 0.5 * (node == core), root
    )
    contains_core, contains_headline = (
        (node <= target) & (target < forest.end) for target in (core, headline)
    )
    branch = forest.nearest(contains_headline[parent])
    prose_before = np.cumsum(own_prose) - own_prose

    link_density = _safe_ratio(chars - prose, chars)
    subtree_features = [
        chars,
        blocks,
        link_density,
        _safe_ratio(chars, blocks),
        _safe_ratio(chars, subtree_sums(forest.tags) + 1),
        _safe_ratio(prose, prose[root]),
        _safe_ratio(direct_prose, prose),
        subtree_sums(forest.controls),
        subtree_sums(is_content),
        contains_core,
        contains_headline,
    ]
    context_nodes = (
        node,
        parent,
        parent[parent],
        content_ancestor,
        boilerplate_ancestor,
        branch,
    )

    next_sibling = np.where(forest.end < forest.end[parent], forest.end, node)
    prev_sibling = node.copy()
    prev_sibling[next_sibling[next_sibling != node]] = node[next_sibling != node]
    sibling_features = [
        sum_children(np.ones(len(node)))[parent],
        sum_children(own_chars == 0)[parent],
        sum_children(own_chars == 0)[parent[parent]],
        _safe_ratio(chars, chars[parent]),
        _safe_ratio(prose_before - prose_before[parent], prose[parent]),
        *(
            np.where(sibling == node, -1, feature[sibling])
            for sibling in (prev_sibling, next_sibling)
            for feature in (chars, blocks, link_density, forest.kind)
        ),
    ]
    # A boilerplate cue on an ancestor of the headline may be a misnamed wrapper; elsewhere it applies to the whole subtree.
    inherited_cues = boilerplate_cues * ~contains_headline
    article_ancestor = forest.nearest(forest.kind == KIND_IDS["article"])
    position_features = [
        *(
            mask[forest.nearest(mask)]
            for mask in (inherited_cues > 0, inherited_cues & ~CUE_BITS["header"] > 0)
        ),
        *(
            (container <= node) & (node < forest.end[container])
            for container in (content_ancestor[headline], article_ancestor[headline])
        ),
        depth,
        depth - depth[branch],
        depth - depth[core],
        depth[headline] - depth[branch],
        depth[core] - depth[forest.nearest(contains_core)],
        depth - depth[forest.nearest(contains_core)],
        depth[boilerplate_ancestor] - depth[content_ancestor],
        is_content[content_ancestor],
        is_content[content_ancestor[headline]],
        boilerplate_cues[boilerplate_ancestor] > 0,
        forest.kind[article_ancestor] == KIND_IDS["article"],
        subtree_sums(forest.kind == KIND_IDS["article"])[root],
        forest.kind[boilerplate_ancestor] == KIND_IDS["landmark"],
        is_h1[headline],
        np.sign(node - headline),
        np.sign(node - core),
        _safe_ratio(prose_before - prose_before[root], prose[root]),
    ]
    feature_rows = chain(
        (feature[indices] for indices in context_nodes for feature in subtree_features),
        sibling_features,
        position_features,
        (
            forest.kind[indices] == kind
            for indices in (node, parent)
            for kind in KIND_IDS.values()
        ),
        (
            forest.cues[indices] & cue > 0
            for indices in (node, boilerplate_ancestor)
            for cue in CUE_BITS.values()
        ),
    )
    return np.fromiter(feature_rows, (np.float32, (len(node),)))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _argmax_per_page(scores: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Return, for each node, the index of the highest-scoring node on its page. Ties go to the first."""
    return np.lexsort((-scores, root))[root]
