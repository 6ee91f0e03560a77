"""Prepare a training corpus: filter, de-duplicate, redact, mix and pack the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvstream.llm.common import read, saved
from pvstream.llm.jobs import toxicity_model
from pvstream.llm.mixing import mixed_documents
from pvstream.llm.ngram_join import ngram_jaccard_join
from pvstream.llm.packing import best_fit_pack, token_pieces
from pvstream.llm.personal_data import redact_personal_data, train_tagger
from pvstream.llm.tokens import vocabulary_file
from pvstream.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half; null and empty texts get a usual one and stay."""
    score = "toxicity_of_" + max(docs.columns, key=len)
    scored = score_toxicity(docs, toxicity_model(spark, sf_dir), score_col=score)
    return scored.where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that a similarity of 0.8 or more of 5-word shingles forms: that with the smallest id.

    Documents without an id are kept; rows that repeat an id stay together.
    """
    joined = ngram_jaccard_join(docs, n=5, percent=80)
    dropped = joined.where("component_id != doc_id").select(F.col("doc_id").alias("_doc_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("_doc_id"), "left_anti")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced by its kind, and ``n_chars``, if there is one, set anew."""
    redacted = redact_personal_data(docs, train_tagger(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of their sources weighted 5, 2 and 1 takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a sequence of 1,024 tokens.

    The pieces are written in between, so that a core runs one Python process at a time and not one for each step.
    """
    return best_fit_pack(saved(token_pieces(docs, vocabulary_file()), "corpus-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one reads what the stage before it wrote."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
