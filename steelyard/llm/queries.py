"""The text operators over a folder of tables, one function for each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from steelyard.llm import (byte_bpe, collocations, exact_dedup, fingerprints, html_text, language, licenses, mixing, personal_data,
                           quality, similarity_join, token_files)
from steelyard.llm.common import held_out, prepare, read_table, tokenizer_file
from steelyard.session import materialize, work_dir

RANKS = "byte_bpe_50k.tiktoken"


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and digests of the ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(tokenizer_file(RANKS, tokenizers))
    documents = read_table(prepare(spark), folder, "documents")
    tokens = documents.select("doc_id", byte_bpe.encode(F.col("text"), ranks)["ids"].alias("ids"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), byte_bpe.ids_sha256(F.col("ids")).alias("ids_sha256"),
                         F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one in five documents is kept from training."""
    documents = read_table(prepare(spark), folder, "documents")
    profiles = language.learn(documents.filter(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"), language.identify(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document and the document that stays of it."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.words_taken(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document among documents that share 80 % of their five-word runs."""
    return similarity_join.near_duplicates(read_table(prepare(spark), folder, "documents"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and templates found in every document."""
    documents = read_table(prepare(spark), folder, "documents")
    frequencies = licenses.word_frequencies(documents.select("text"))
    return documents.select("doc_id", licenses.scan(F.col("text"), frequencies).alias("found")).select("doc_id", "found.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and how near it is to an edited copy and to the next document."""
    return fingerprints.edited_likeness(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good; one in five documents is kept from training."""
    documents, labels = (read_table(prepare(spark), folder, name) for name in ("documents", "labels"))
    measured = materialize(documents.select("doc_id", quality.with_statistics(F.col("text")).alias("stats")))
    known = labels.filter("quality is not null").select("doc_id", F.col("quality").alias("label"))
    model = quality.learn(materialize(measured.filter(~held_out()).join(known, "doc_id")))
    return (measured.select("doc_id", held_out().alias("held_out"), model.score(F.col("stats")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def token_index(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents to files, and list each document as the files hold it."""
    with open(tokenizer_file("word_bpe_49k.json", tokenizers), encoding="utf-8") as definition:
        files = token_files.write_tokens(read_table(prepare(spark), folder, "documents"), definition.read(), work_dir(spark))
    return token_files.read_documents(files)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(prepare(spark), folder, "pages")
    return pages.select("page_id", "url", html_text.extract(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: spans of all kinds, and the count and a digest of those whose form alone decides."""
    kinds = ["email", "ip", "card", "phone"]
    documents = personal_data.with_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("spans", lambda s: s["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return documents.select("doc_id", *map(count, kinds), F.sha2(personal_data.listed(plain), 256).alias("base_sha256"),
                            personal_data.listed(F.col("spans")).alias("spans"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return collocations.collocations(read_table(prepare(spark), folder, "documents"))
