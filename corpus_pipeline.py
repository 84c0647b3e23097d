"""Prepare a corpus of documents for training: five stages, each over all that the one before kept.

Every stage takes the session, the documents and the data folder, and returns
the documents that stay.  The last returns their tokens.  Between stages the
documents are written to the shared work folder, so a lost executor never
costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitymerge.llm import bpe_tree, chosen_path, language, pseudonyms, spaced_seeds
from entitymerge.llm.queries import pseudonym_key, tokenizer_file
from entitymerge.session import new_work_dir, table_path

#: Probability from which a predicted language replaces a label.
SURE = 0.99
#: Benchmark items of fewer words are common phrases and drop no document.
PASSAGE_WORDS = 8


def _packed(docs: DataFrame) -> DataFrame:
    """``text`` and all other columns as one, so that no name clashes with those that an operator adds."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _unpacked(packed: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The ``columns`` of a packed table again, with ``changed`` ones in place of theirs."""
    return packed.select(*[changed[c].alias(c) if c in changed else F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letters, null texts included, and give the others their language.

    The model's answer replaces a label where it is sure; elsewhere it only
    fills in missing ones.  If no document has a language to learn from, all keep theirs.
    """
    found = language.identify(_packed(docs.where(F.col("text").rlike(r"\p{L}"))), language.train(docs), keep=["text", "row"])
    known = F.when(F.col("lang_pred") != language.UNDETERMINED, F.col("lang_pred"))
    return _unpacked(found, docs.columns, lang=F.when(F.col("score") >= SURE, known).otherwise(F.coalesce(F.col("row.lang"), known)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones, that with the smallest id; repeated rows stay together."""
    copies = chosen_path.similar_documents(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage of at least ``PASSAGE_WORDS`` words; null texts hold none."""
    found = spaced_seeds.contaminated_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), min_words=PASSAGE_WORDS)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data; null texts stay null."""
    changed = pseudonyms.pseudonymise(_packed(docs), pseudonym_key(spark), count="n_changed")
    length = F.when(F.col("n_changed") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    return _unpacked(changed, docs.columns, n_chars=length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to; a null text has none."""
    return bpe_tree.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("personal data", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the folder's documents and return the tokens of what stays."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
