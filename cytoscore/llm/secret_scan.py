"""Detect credentials in documents, including those inside nested encodings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoscore.llm.frames import apply_kernel, as_valid_utf8
from cytoscore.llm.kernels.decoding_layers import RULES, SecretRule, scan

MAX_EXPANSION_RATIO = 32
MIN_DECODE_BUDGET = 2**22
SCAN_RESULT_DDL = (
    "secrets array<struct<kind: string, start: long, end: long, encodings: array<string>>>, "
    "redacted_text string"
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    max_growth: int = MAX_EXPANSION_RATIO,
    min_budget: int = MIN_DECODE_BUDGET,
    text_column: str = "text",
) -> DataFrame:
    """Scan each text for secrets, recursively decoding and scanning any encoded content.

    Handles percent and form encoding, backslash escapes, character references, full-width and
    invisible characters, UTF-16, base64, gzip, zlib, bzip2, xz and zstd, nested in any order.

    Adds or replaces the ``secrets`` and ``redacted_text`` columns. Each secret has a kind, a span
    in the original text (code points, end exclusive) and a list of encoding layers, which is empty
    for plaintext. For an assignment the span covers only the value, unless the rule sets
    ``whole_match``. Secrets are sorted by start offset, then by the order of ``rules``.

    Decoded output is limited to ``max_growth`` times the text length or ``min_budget`` characters,
    whichever is larger. Content over the limit, such as a decompression bomb, is reported and
    redacted as a secret of kind 'unscanned'. A null text has no secrets and stays null. Preserves
    all rows and does not shuffle.
    """
    kernel = partial(
        scan, rules=tuple(rules), max_growth=max_growth, min_budget=min_budget
    )
    scanned = apply_kernel(docs, kernel, SCAN_RESULT_DDL, as_valid_utf8(text_column))
    return scanned.withColumn(
        "redacted_text", F.coalesce("redacted_text", as_valid_utf8(text_column))
    )
