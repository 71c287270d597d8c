"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A linear classifier scores each block's log odds of being content, which set its terminal
capacities. Smoothness edges penalise giving different labels to adjacent or sibling blocks. This
keeps a short line inside an article and drops a long teaser surrounded by links.
"""

import math
import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import compress
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from airtally.llm.documents import sanitize_text
from airtally.llm.html_blocks import Page
from airtally.llm.html_regions import Regions
from airtally.llm.logistic import SparseRows, fit_logistic
from airtally.llm.min_cut import find_source_side
from airtally.llm.runtime import Columns, map_slices, row_function
from airtally.llm.sampling import is_sampled

# Default block classifier weights before fitting, as log odds per feature.
PRIOR_WEIGHTS = {
    "constant": -2.0,
    "length": 0.8,
    "link_share": -8.0,
    "ends_sentence": 0.5,
    "paragraph": 0.5,
    "headline": 2.5,
    "sounds_like_notice": -2.5,
    "is_label": -12.0,
    "in_densest_element": 4.0,
}
# Log-odds offsets derived from the page's markup.
IN_ARTICLE = 3.5
NEAR_ARTICLE = -0.5
OFF_ARTICLE = -4.0
IN_FURNITURE = -20.0
# Penalties for giving different labels to adjacent blocks and to non-boilerplate siblings.
ADJACENT, SIBLINGS = 1.5, 1.0

MAX_TRAINING_PAGES = 2000
MAX_TRAINING_BLOCKS = 100_000
_L2_PENALTY = 0.5
_CAPACITY_SCALE = 100
_MAX_NOTICE_LENGTH = 300
_NOTICE_PATTERN = re.compile(
    r"©|copyright|rights reserved|cookie|privacy policy|terms of (?:use|service)|subscribe"
    r"|newsletter|sign (?:in|up)|log ?in|advertisement|sponsored|read more|share (?:this|on)"
    r"|leave a (?:comment|reply)|posted by|powered by|enable javascript"
)
_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"advertisement|sponsored(?: content| links?)?|(?:read more|share this)\b.{0,20}"
)


def with_main_text(
    pages_df: DataFrame,
    weights: Mapping[str, float] = PRIOR_WEIGHTS,
    output_col: str = "text",
) -> DataFrame:
    """Add a column with the main text of each page's `html`, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed. `<br>` ends a
    block. Scripts, styles, controls, hidden elements and inline ads are always excluded. Malformed
    markup is repaired much as in a browser, and long pages are not truncated. No shuffle is needed.

    Null pages and pages without content produce an empty string. Ties between content and
    boilerplate resolve to boilerplate. All rows and columns are preserved, except that an existing
    `output_col` is overwritten.
    """
    extract_fn = partial(
        _extract_main_text, weights=[weights[name] for name in PRIOR_WEIGHTS]
    )
    extracted = row_function(
        pages_df.sparkSession, extract_fn, "text string", sanitize_text("html")
    )
    return pages_df.withColumn(output_col, extracted["text"])


def fit_block_classifier(
    pages_df: DataFrame,
    sample_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> dict[str, float]:
    """Fit the block classifier's weights on a crawl, using unambiguous markup as weak labels.

    The features exclude that markup, so the model generalises to pages without it. About
    `sample_pages` pages are sampled, and at most `max_blocks` of their blocks are used. Returns
    `PRIOR_WEIGHTS` if there are no labelled blocks.
    """
    sampled_df = pages_df.where(is_sampled(pages_df, sample_pages, "html")).select(
        sanitize_text("html")
    )
    labelled_df = map_slices(
        sampled_df.distinct(),
        _extract_labelled_blocks,
        "shape array<double>, content int",
    )
    training_table = (
        labelled_df.orderBy(xxhash64("shape"), "content").limit(max_blocks).toArrow()
    )
    features = (
        training_table["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS))
    )
    labels = training_table["content"].to_numpy()
    # Balance the classes, since their frequencies only reflect what authors happen to mark up.
    sample_weights = 1 / np.bincount(labels)[labels]
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = fit_logistic(
        SparseRows.of(features), labels, prior, _L2_PENALTY, sample_weights
    )
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))


def _extract_main_text(rows: pa.RecordBatch, weights: list[float]) -> Columns:
    texts = []
    for source in rows["html"].to_pylist():
        page = Page(source)
        regions = Regions(page)
        terminal_capacities = [
            round(
                _CAPACITY_SCALE * (markup_log_odds + sum(map(mul, features, weights)))
            )
            for features, markup_log_odds in _extract_block_features(page, regions)
        ]
        is_content = find_source_side(
            terminal_capacities, _build_smoothness_edges(page, regions)
        )
        texts.append(
            "\n".join(block.text for block in compress(page.blocks, is_content))
        )
    return {"text": texts}


def _extract_labelled_blocks(rows: pa.RecordBatch) -> Columns:
    feature_vectors, labels = [], []
    for page in map(Page, rows["html"].to_pylist()):
        for features, markup_log_odds in _extract_block_features(page, Regions(page)):
            if markup_log_odds in (IN_ARTICLE, IN_FURNITURE):
                feature_vectors.append(features)
                labels.append(int(markup_log_odds == IN_ARTICLE))
    return {"shape": feature_vectors, "content": labels}


def _extract_block_features(
    page: Page, regions: Regions
) -> Iterator[tuple[list[float], float]]:
    """Yield each block's feature vector, in `PRIOR_WEIGHTS` order, and its markup log odds."""
    has_article = any(
        a and not b for a, b in zip(regions.in_article, regions.in_furniture)
    )
    for i, block in enumerate(page.blocks):
        text, tag = block.text, block.element.tag
        short_text = text.lower() if len(text) <= _MAX_NOTICE_LENGTH else ""
        features = (
            1,
            math.log(min(max(len(text), 10), 600) / 100),
            block.link_share,
            text[-1] in '.!?…。”"',
            tag in ("p", "blockquote", "pre"),
            regions.is_headline[i],
            bool(_NOTICE_PATTERN.search(short_text)),
            bool(_BOILERPLATE_LABEL_PATTERN.fullmatch(short_text)),
            regions.in_densest[i] > 0,
        )
        if regions.in_furniture[i]:
            markup_log_odds = IN_FURNITURE
        elif regions.in_article[i]:
            markup_log_odds = IN_ARTICLE
        else:
            markup_log_odds = (
                NEAR_ARTICLE if regions.in_content[i] else OFF_ARTICLE * has_article
            )
        yield list(map(float, features)), markup_log_odds


def _build_smoothness_edges(
    page: Page, regions: Regions
) -> Iterator[tuple[int, int, int]]:
    last_index_by_container = {}
    for i, (block, container) in enumerate(zip(page.blocks, regions.holders)):
        if i:
            proximity = 1 / max(block.distance - 1, 1)
            yield i - 1, i, round(_CAPACITY_SCALE * ADJACENT * proximity)
        if regions.in_furniture[i]:
            continue
        if container in last_index_by_container:
            yield last_index_by_container[container], i, round(
                _CAPACITY_SCALE * SIBLINGS
            )
        last_index_by_container[container] = i
