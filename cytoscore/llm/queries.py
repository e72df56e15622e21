"""Queries that run each corpus operator on a full table using its production settings.

Queries that can be expressed in plain SQL are followed by a ``..._SQL`` constant with the DuckDB
equivalent, and the tests compare the two results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.llm.decontamination import find_contamination
from cytoscore.llm.html_extraction import extract_main_text, train_block_labeller
from cytoscore.llm.kernels.decoding_layers import RULES
from cytoscore.llm.language_id import identify_languages, train_language_model
from cytoscore.llm.license_scan import scan_licenses, train_license_classifier
from cytoscore.llm.line_dedup import remove_repeated_chunks
from cytoscore.llm.secret_scan import scan_secrets
from cytoscore.llm.sentence_pieces import encode_pieces, load_vocabulary
from cytoscore.llm.simhash import find_near_duplicate_groups
from cytoscore.llm.suffix_dedup import remove_repeated_substrings
from cytoscore.llm.top_k import quantise_vectors, top_k
from cytoscore.sources.files import join_path
from cytoscore.sources.tables import read_with_inferred_schema


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_inferred_schema(
        spark, join_path(data_dir, f"{name}.parquet"), name
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language ID training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matched items."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_document_texts(spark, data_dir), benchmark_items
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(13, len(words)) AS width FROM split WHERE is_item AND words <> []),
placed AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed),
windows AS (
    SELECT is_item, id, place, width, array_to_string(run[:width], ' ') AS phrase
    FROM ahead JOIN widths ON width <= len(run) AND (NOT is_item OR width = least(13, n))),
hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
           unnest(range(doc.place, doc.place + doc.width)) AS hit
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item),
hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hit_words GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families each document declares, with the matching paragraphs."""
    docs = _read_document_texts(spark, data_dir)
    return scan_licenses(docs, train_license_classifier(docs)).drop("text")


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines within and across documents, keeping the first occurrence."""
    return remove_repeated_chunks(_read_document_texts(spark, data_dir)).drop("text")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a hash of the rest."""
    return remove_repeated_substrings(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


REPEATED_SUBSTRINGS_SQL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (SELECT doc_id, bytes, unnest(range(1, octet_length(bytes) + 1)) AS place FROM texts),
windows AS (SELECT doc_id, place, bytes[place:place + 199] AS content FROM places),
judged AS (
    SELECT doc_id, place, hex(content[1:1]) AS byte,
           octet_length(content) = 200 AND count(*) OVER (PARTITION BY content) > 1 AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS removed
    FROM judged),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (
        PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicate_groups(_read_document_texts(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th vector by quantised inner product."""
    vectors = quantise_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    neighbours = top_k(
        vectors.filter(F.col("id") % 50 == 0), vectors, k=5, skip_own_id=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, coalesce(list_sum(list_transform(
        list_zip(query.weights, other.weights), lambda two: two[1] * two[2])), 0)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    flagged_docs = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(flagged_docs, model).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, and the spans of all secrets.

    Spans cover the whole match, so the span of an assignment starts at the variable name.
    """

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    def count_plaintext(kind: str) -> Column:
        return F.size(F.filter(plaintext_secrets, lambda s: s.kind == kind)).cast(
            "long"
        )

    plaintext_secrets = F.filter("secrets", lambda s: F.size(s.encodings) == 0)
    rules = [rule._replace(whole_match=True) for rule in RULES]
    return scan_secrets(_read_document_texts(spark, data_dir), rules).select(
        "doc_id",
        *[
            count_plaintext(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ],
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_pieces(_read_document_texts(spark, data_dir), load_vocabulary()).drop(
        "text"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, train_block_labeller(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
