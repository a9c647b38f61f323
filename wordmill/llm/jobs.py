"""The jobs over the shared tables: every function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import bpe, languages, packing, permutation_index, personal_data, quality, token_counts
from wordmill.llm.exact_search import exact_top_k
from wordmill.llm.lexical_search import rank_documents
from wordmill.llm.licenses import license_notices
from wordmill.llm.main_text import main_text
from wordmill.llm.near_duplicates import near_duplicate_classes
from wordmill.llm.saving import saved
from wordmill.llm.source_divergence import source_divergence
from wordmill.sources.tables import read_table


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names; every worker has the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): quality of every document, learnt from the labels not held out.

    A third of the documents, chosen by a checksum of their id, is held out of training.
    """
    stats = saved(quality.document_statistics(read_table(spark, folder, "documents")), "statistics")
    labels = quality.one_label_per_document(read_table(spark, folder, "labels"))
    model = quality.fit(stats.where(~quality.held_out()).join(labels, "doc_id"))
    scored = quality.score(stats, model)
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", "predicted")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every document encoded and decoded again."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit): size of every document, and whether it exceeds 1024 tokens."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): personal data in every document.

    ``spans`` lists all spans as kind:start:end; ``base_sha256`` is the digest
    of this list for the four counted kinds alone.
    """
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    kinds = personal_data.BASE_KINDS
    names = [k.name for k in kinds]
    return found.select(
        "doc_id",
        *[personal_data.count_of(F.col("found"), k).alias(f"n_{k.name}") for k in kinds],
        F.sha2(personal_data.listed(F.filter("found", lambda s: s["kind"].isin(names))), 256).alias("base_sha256"),
        personal_data.listed(F.col("found")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): classes of documents that share at least 80% of their word pairs."""
    return near_duplicate_classes(read_table(spark, folder, "documents"), words=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): all documents packed into sequences of 4096 tokens."""
    return packing.pack(packing.pieces(read_table(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json")))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the 10 highest integer inner products for every hundredth vector."""
    return exact_top_k(read_table(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """(query_id, rank, vec_id, score): about the 20 nearest vectors of every twentieth vector."""
    return permutation_index.nearest(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page."""
    return main_text(read_table(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, licenses, n_notices, confidence): licence families that each document's notices name."""
    return license_notices(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): the language of every document, learnt from the labels not held out.

    A fifth of the documents, chosen by a checksum of their id, is held out of training.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = languages.identify(docs, languages.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source's words are from other sources' and its language's."""
    return source_divergence(read_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """(item_id, rank, doc_id, score): the 50 documents that match each benchmark item best by their words."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
