"""Build hashed tag-path and word features for leaf blocks, and select the main-text blocks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, compress, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa

from cytoscore.llm.kernels.batches import lengths_to_offsets, ranges
from cytoscore.llm.kernels.bilstm import SequenceLabeller
from cytoscore.llm.kernels.html_blocks import Block, parse_leaf_blocks
from cytoscore.llm.kernels.learning import SparseRows
from cytoscore.llm.kernels.words import TokenizedTexts

PATH_FEATURES = 2**13
WORD_FEATURES = 2**13
N_FEATURES = PATH_FEATURES + WORD_FEATURES
# Added to a block's word count, so that the only word of a short block does not outweigh its path.
SMOOTHING_WORDS = 5


def extract_block_features(blocks: Sequence[Block]) -> SparseRows:
    """Return hashed features per block: binary structure indicators and smoothed term frequencies."""
    structures = [_block_structure(block) for block in blocks]
    ids_by_structure = {
        structure: _hash_structure_features(*structure) for structure in set(structures)
    }
    structural_ids = [ids_by_structure[structure] for structure in structures]
    n_structural = np.array([len(columns) for columns in structural_ids], np.int64)

    words = TokenizedTexts.of(
        pa.array([block.text for block in blocks], pa.large_string())
    )
    encoded = words.spellings.dictionary_encode()
    word_hashes = np.fromiter(map(crc32, encoded.dictionary.to_numpy(False)), np.int64)
    n_words = np.diff(words.offsets)

    offsets = lengths_to_offsets(n_structural + n_words)
    columns = np.empty(offsets[-1], np.int64)
    values = np.ones(offsets[-1], np.float32)
    columns[ranges(offsets[:-1], n_structural)] = list(
        chain.from_iterable(structural_ids)
    )
    word_entries = ranges(offsets[:-1] + n_structural, n_words)
    columns[word_entries] = (
        PATH_FEATURES + word_hashes[encoded.indices.to_numpy()] % WORD_FEATURES
    )
    values[word_entries] = 1 / (n_words + SMOOTHING_WORDS).repeat(n_words)
    return SparseRows(offsets, columns, values)


def _block_structure(block: Block) -> tuple:
    """Return the path, tag, length bucket, link density bucket and end-of-sentence flag."""
    ends_sentence = block.text[-1] in ".!?"
    log_length = len(block.text).bit_length()
    return (
        block.path,
        block.tag,
        min(log_length, 10),
        round(3 * block.link_share),
        ends_sentence,
    )


def _hash_structure_features(path: frozenset[str], *properties: object) -> list[int]:
    names = [*sorted(path), *(f"{i}={value}" for i, value in enumerate(properties))]
    return [crc32(name.encode()) % PATH_FEATURES for name in names]


def main_texts(pages: pa.Array, labeller: SequenceLabeller) -> Sequence:
    """Return each page's newline-joined main text, total block count and main block count."""
    page_blocks = [parse_leaf_blocks(html or "") for html in pages.to_pylist()]
    offsets = lengths_to_offsets([len(blocks) for blocks in page_blocks])
    features = extract_block_features(list(chain.from_iterable(page_blocks)))
    is_main = (labeller.forward(features, offsets).margins > 0).tolist()
    main_blocks = [
        [block.text for block in compress(blocks, is_main[start:end])]
        for blocks, (start, end) in zip(page_blocks, pairwise(offsets), strict=True)
    ]
    return (
        ["\n".join(texts) for texts in main_blocks],
        np.diff(offsets),
        [len(texts) for texts in main_blocks],
    )
