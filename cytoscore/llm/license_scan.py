"""Find licence notices in documents with a trained paragraph classifier."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoscore.llm.frames import apply_kernel, sample_texts, as_valid_utf8
from cytoscore.llm.kernels.learning import SEED
from cytoscore.llm.kernels.license_classifier import (
    PARAGRAPH,
    UNKNOWN,
    LicenseClassifier,
    NgramVectorizer,
    TemplateMatcher,
)
from cytoscore.llm.license_notices import (
    GRANT_PHRASES,
    NOTICE_PREFIXES,
    HARD_NEGATIVES,
    TEMPLATES,
)

SAMPLE_ROWS = 500
MAX_SAMPLE_BYTES = 2**15
EXAMPLES_PER_FAMILY = 300
# Sampled paragraphs this similar to a template may be real notices, so are not used as negatives.
SUSPECT_SIMILARITY = 0.5
SCAN_RESULT_DDL = (
    "n_paragraphs int, notices array<struct<family: string, start: long, end: long, "
    "probability: double, similarity: double, confirmed: boolean, superseded: boolean>>"
)


def train_license_classifier(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    sample_rows: int = SAMPLE_ROWS,
    text_column: str = "text",
) -> LicenseClassifier:
    """Train a licence family classifier on augmented ``templates`` and negatives from the corpus.

    The 'unknown' class is trained on hard negatives and paragraphs from at most ``sample_rows``
    documents of up to 32 KiB, sampled by hash. If ``docs`` is empty, only hard negatives are used.
    """
    variants = {
        family: sorted(
            {
                text.replace(GRANT_PHRASES[0], grant)
                for text in texts
                for grant in GRANT_PHRASES
            }
        )
        for family, texts in templates.items()
    }
    matcher = TemplateMatcher(variants)
    negatives = [
        paragraph
        for text in sample_texts(
            docs, as_valid_utf8(text_column), sample_rows, MAX_SAMPLE_BYTES
        )
        for paragraph in PARAGRAPH.findall(text)
        if max(matcher.similarities(paragraph, list(variants))) < SUSPECT_SIMILARITY
    ]
    vectorizer = NgramVectorizer(
        [text for texts in variants.values() for text in texts]
    )
    return LicenseClassifier(
        vectorizer,
        matcher,
        *zip(*_generate_training_examples(templates, negatives), strict=True),
    )


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    min_probability: float = 0.2,
    min_similarity: float = 0.75,
    text_column: str = "text",
) -> DataFrame:
    """Classify every paragraph and verify candidate notices against their family's templates.

    Adds ``n_paragraphs``, ``notices`` and ``licenses``, replacing any columns with those names.
    Each notice has a family predicted with at least ``min_probability``, its paragraph's span (code
    points, end exclusive) and ``similarity``, the fraction of a template's word bigrams it contains.
    It is ``confirmed`` if that is at least ``min_similarity``. A bare "all rights reserved" is
    ``superseded`` when licence terms follow within three paragraphs, as in any BSD licence.
    ``licenses`` lists the sorted, distinct families of confirmed notices that are not superseded.

    Null or blank text has no paragraphs. Rows are scanned independently, without a shuffle, and
    none are dropped.
    """
    thresholds = {"min_probability": min_probability, "min_similarity": min_similarity}
    families = F.filter(
        "notices", lambda notice: notice["confirmed"] & ~notice["superseded"]
    )["family"]
    scanned_df = apply_kernel(
        docs,
        partial(classifier.scan, **thresholds),
        SCAN_RESULT_DDL,
        as_valid_utf8(text_column),
    )
    return scanned_df.withColumn("licenses", F.sort_array(F.array_distinct(families)))


def _generate_training_examples(
    templates: Mapping[str, Sequence[str]], negatives: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, label) pairs. Notices and hard negatives get the same kinds of context."""
    rng = Random(SEED)

    def add_context(sentence: str) -> str:
        before, after = (
            rng.choice(negatives or [""]) * (rng.random() < 0.3) for _ in range(2)
        )
        prefix = rng.choice(NOTICE_PREFIXES) * (rng.random() < 0.3)
        return " ".join([before, prefix, sentence, after])

    for family, texts in templates.items():
        for _ in range(EXAMPLES_PER_FAMILY):
            # A licence name alone also indicates its family, though no template will confirm it.
            grant = rng.choice(GRANT_PHRASES) * (rng.random() < 0.75)
            words = rng.choice(texts).replace(GRANT_PHRASES[0], grant).split()
            if len(words) > 8 and rng.random() < 0.3:
                del words[rng.randrange(len(words))]
            notice = re.sub(r"\b[1-4]\b", rng.choice("1234"), " ".join(words))
            yield add_context(notice), family
    for _ in range(4 * EXAMPLES_PER_FAMILY):
        yield add_context(rng.choice([*HARD_NEGATIVES, "", ""])), UNKNOWN
    yield from ((paragraph, UNKNOWN) for paragraph in negatives)
