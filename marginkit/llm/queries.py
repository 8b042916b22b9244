"""Text jobs over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.llm import (
    decontamination,
    mixing,
    page_text,
    personal_data,
    repeated_passages,
    simhash,
    spot_signatures,
    text_quality,
    token_files,
    toxicity,
    url_filter,
)
from marginkit.llm.tables import read
from marginkit.sources.storage import shared_path


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over four-word shingles and its component within 4 bits."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, as counts, a digest and a list of spans."""
    return personal_data.span_report(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    return mixing.mixed_sizes(read(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it matches."""
    return decontamination.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def edited_text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Spot-signature fingerprints of every document and of the same text half replaced."""
    return spot_signatures.edit_report(read(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.judged(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return text_quality.judged(read(spark, folder, "documents"), read(spark, folder, "labels"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url, by rule or by the words of its name."""
    return url_filter.judged(read(spark, folder, "pages"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without menus, adverts, forms and comments."""
    return page_text.main_text(read(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document before and after passages of earlier documents go, with a digest of the rest."""
    kept = repeated_passages.without_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def stored_token_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each document's token ids lie in freshly written token files, with their number and checksum.

    Without ``tokenizer_file``, the word-end tokenizer in the folder TOKENIZER_DIR is used.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = shared_path(spark, "token_files", uuid.uuid4().hex)
    docs = read(spark, folder, "documents")
    token_files.write(token_files.encoded(docs, tokenizer_file, end_id=1, by_words=True), path)
    size = (F.octet_length("ids") / 4).cast("long")
    return token_files.read_documents(spark, path).select(
        "doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
