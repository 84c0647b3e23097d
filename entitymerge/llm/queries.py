"""Jobs over a data folder: each reads its table and applies one operator to all of it."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitymerge.llm import (
    alignment,
    bpe_tree,
    cap_filters,
    chosen_path,
    hilbert,
    language,
    licences,
    negatives,
    pseudonyms,
    refinement,
    repeats,
    spaced_seeds,
    token_spans,
)
from entitymerge.session import table_path

SHARDS = 24
#: Session setting with the secret of the pseudonyms, which keeps them the same from run to run.
KEY_SETTING = "entitymerge.pseudonym.key"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that the session names, or a new one that nobody learns and that only this run uses."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 24 shards of equal counts, near each other in size, language and source."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), "lang", "source")
    return hilbert.hilbert_shards(rows, "doc_id", ["size", "lang", "source"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "hilbert")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors linked by a cosine of 0.9 or more, and their classes."""
    return cap_filters.near_duplicates(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of training."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language.train(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = bpe_tree.encode_and_decode(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that stand anywhere else."""
    cut = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 0.8 of their five-word shingles, and their classes."""
    return chosen_path.similar_documents(_table(spark, data_dir, "documents"))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    documents = _table(spark, data_dir, "documents").select("doc_id", token_spans.lines("text").alias("lines"))
    return token_spans.section_token_counts(documents, "lines", tokenizer_file("byte_bpe_50k.tiktoken"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages that stand in documents, up to replaced words."""
    return spaced_seeds.contaminated_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal numbers, dates, addresses and secrets replaced."""
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), pseudonym_key(spark))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan(_table(spark, data_dir, "documents"))


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, with a digest of every text."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", F.sha2(refinement.bare("text"), 256).alias("text_sha256"))
    return refinement.exact_duplicates(documents, keep=["text_sha256"]).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; every seventh has the label after its own, as a check against easy labels."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(_table(spark, data_dir, "embeddings").withColumn("label", shifted), F.col("vec_id") % 50 == 0)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual each link is in the corpus."""
    aligned = alignment.align_tokens(
        _table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    n = F.size("links").cast("long")
    return alignment.weigh_links(
        aligned.select("doc_id", "n_a", "n_b", n.alias("n_groups"), n.alias("n_links"), digest.alias("groups_sha256"), "links"))
