"""Extract the main text of web pages by classifying their leaf blocks with a BiLSTM.

The model follows Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence
Labeling Model" (WWW 2020).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from cytoscore.llm.frames import apply_kernel, sample_texts, as_valid_utf8
from cytoscore.llm.kernels.batches import lengths_to_offsets
from cytoscore.llm.kernels.bilstm import SequenceLabeller
from cytoscore.llm.kernels.block_features import (
    N_FEATURES,
    extract_block_features,
    main_texts,
)
from cytoscore.llm.kernels.html_blocks import parse_leaf_blocks
from cytoscore.llm.kernels.learning import SEED
from cytoscore.llm.page_labels import (
    LabelledBlocks,
    SyntheticPageGenerator,
    label_by_landmarks,
)

SAMPLE_PAGES = 200
MAX_SAMPLE_BYTES = 2**18
MIXED_PAGES = 2000
# Target ratio of synthetic to real training pages. Real pages are oversampled to reach it.
MIXED_PER_REAL_PAGE = 4


def train_block_labeller(
    pages_df: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    mixed_pages: int = MIXED_PAGES,
    html_column: str = "html",
) -> SequenceLabeller:
    """Train a labeller on a hash-based sample of at most ``sample_pages`` pages of up to 256 KiB.

    Pages with an <article> or <main> landmark are labelled automatically, and their main text is
    used to generate ``mixed_pages`` synthetic pages (see ``page_labels``). If the input is empty,
    training uses only synthetic pages.
    """
    sample = sample_texts(
        pages_df, as_valid_utf8(html_column), sample_pages, MAX_SAMPLE_BYTES
    )
    examples = list(
        filter(None, (label_by_landmarks(parse_leaf_blocks(html)) for html in sample))
    )
    generator = SyntheticPageGenerator(
        [block.text for page in examples for block, is_main in page if is_main], SEED
    )
    repeats = math.ceil(mixed_pages / MIXED_PER_REAL_PAGE / max(len(examples), 1)) or 1
    return fit_block_labeller(
        examples * repeats + [generator.page() for _ in range(mixed_pages)]
    )


def fit_block_labeller(examples: Sequence[LabelledBlocks]) -> SequenceLabeller:
    """Fit a labeller on pages given as (block, is_main) pairs (see ``parse_leaf_blocks``)."""
    examples = [page for page in examples if page]
    if not examples:
        raise ValueError("there are no labelled blocks to train on")
    blocks, labels = zip(*chain.from_iterable(examples), strict=True)
    labeller = SequenceLabeller(N_FEATURES)
    offsets = lengths_to_offsets([len(page) for page in examples])
    labeller.fit(extract_block_features(blocks), offsets, np.array(labels))
    return labeller


def extract_main_text(
    pages_df: DataFrame, labeller: SequenceLabeller, html_column: str = "html"
) -> DataFrame:
    """Classify each block using its whole page as context, and concatenate the main-text blocks.

    Adds ``text``, ``n_blocks`` and ``n_main_blocks``, replacing existing columns with those names.
    Blocks are split at block elements and <br>. Character references are decoded, whitespace is
    collapsed to single spaces, and blocks are joined with newlines. Headings count as main text;
    scripts, styles and comments are always excluded.

    Null or empty pages produce an empty string, and malformed markup is parsed on a best-effort
    basis. Rows are processed independently, without a shuffle, and none are dropped.
    """
    kernel = partial(main_texts, labeller=labeller)
    output_schema = "text string, n_blocks long, n_main_blocks long"
    return apply_kernel(pages_df, kernel, output_schema, as_valid_utf8(html_column))
