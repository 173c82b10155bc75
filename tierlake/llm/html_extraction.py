"""Extract the main text of web pages by classifying DOM nodes with boosted trees.

The model predicts the log-odds that each node contains main text. Decoding then selects the highest-scoring set
of nodes in which every node's parent is also selected, so dropping a sidebar also drops its paragraphs.
Extraction runs in a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tierlake.llm.dom import Dom
from tierlake.llm.frames import map_text_batches, expand_struct
from tierlake.llm.page_layouts import generate_page
from tierlake.llm.trees import Forest, fit_forest

NUM_SYNTHETIC_PAGES = 1500
MAX_TRAINING_NODES = 40_000


def fit_extractor(
    examples: Sequence[tuple[str, str]], max_nodes: int = MAX_TRAINING_NODES
) -> Forest:
    """Train on up to ``max_nodes`` nodes from (html, main text) pairs, where the text has one line per block."""
    dom = Dom(html for html, _ in examples)
    main_blocks = [set(main_text.split("\n")) - {""} for _, main_text in examples]
    is_main = np.array(
        [
            text in main_blocks[page]
            for page, text in zip(dom.page, dom.texts, strict=True)
        ],
        bool,
    )
    nodes = np.random.default_rng(0).permutation(np.flatnonzero(dom.below(dom.chars)))[
        :max_nodes
    ]
    return fit_forest(
        dom.features()[nodes],
        dom.below(is_main)[nodes] > 0,
        trees=70,
        depth=5,
        learning_rate=0.3,
    )


@cache
def default_extractor() -> Forest:
    """Return an extractor trained on synthetic pages."""
    return fit_extractor([generate_page(seed) for seed in range(NUM_SYNTHETIC_PAGES)])


def decode(parents: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Return the node mask that maximises total log-odds while including all roots and each selected node's parent.

    Parents must precede their children, and a root is its own parent.
    """
    subtree_scores = list(log_odds)
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    is_selected: list[bool] = []
    for node, parent in enumerate(parents):
        is_selected.append(
            parent == node or is_selected[parent] and subtree_scores[node] > 0
        )
    return is_selected


def predict_main_texts(extractor: Forest, pages: Sequence[str]) -> list[str]:
    """Return each page's predicted main text, with one line per block in document order."""
    dom = Dom(pages)
    is_selected = decode(
        dom.parent.tolist(), extractor.log_odds(dom.features()).tolist()
    )
    lines_by_page: list[list[str]] = [[] for _ in pages]
    for node in np.flatnonzero(is_selected & (dom.chars > 0)):
        lines_by_page[dom.page[node]].append(dom.texts[node])
    return ["\n".join(lines) for lines in lines_by_page]


def extract_main_text(
    pages: DataFrame, extractor: Forest | None = None, html_col: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length ``n_chars``, replacing any columns with those names.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed. Null or empty
    pages, and pages without main text, produce an empty string. Malformed HTML is parsed on a best-effort basis,
    with no limit on length or nesting depth. Duplicate rows produce the same text.
    """
    forest = extractor or default_extractor()
    text = map_text_batches(
        html_col,
        "text string",
        lambda batch: {
            "text": predict_main_texts(
                forest, [h.decode(errors="replace") for h in batch]
            )
        },
    )
    return expand_struct(pages, text).withColumn("n_chars", length("text").cast("long"))
