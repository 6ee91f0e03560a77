"""Corpus jobs: each applies one operator to a whole table under ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvstream.llm.class_lm import train_and_score
from pvstream.llm.common import fold, read, saved
from pvstream.llm.embedding_dedup import embedding_near_duplicates
from pvstream.llm.frames import fill_in_middle, sample_digests, store_frames
from pvstream.llm.language import identify_language, train_language
from pvstream.llm.mixing import mix_sources
from pvstream.llm.ngram_join import ngram_jaccard_join
from pvstream.llm.packing import best_fit_pack, token_pieces
from pvstream.llm.personal_data import find_personal_data, train_tagger
from pvstream.llm.quality import adaptive_quality
from pvstream.llm.retrieval_packing import retrieval_pack
from pvstream.llm.spelling import count_words, spelling_variants
from pvstream.llm.token_files import ids_checksum, read_token_files, write_token_files
from pvstream.llm.tokens import vocabulary_file
from pvstream.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from pvstream.session import run_folder


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors of ``embeddings`` with the groups that cosines of 0.95 or more form."""
    return embedding_near_duplicates(read(spark, tables_dir, "embeddings"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` grouped by a Jaccard similarity of 0.9 or more of their 3-word shingles."""
    joined = ngram_jaccard_join(read(spark, tables_dir, "documents"), n=3, percent=90)
    return joined.select("doc_id", "n_shingles", "component_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` as token pieces placed in sequences of 1,024 tokens, with a checksum of each piece."""
    pieces = token_pieces(read(spark, tables_dir, "documents"), vocabulary_file())
    return best_fit_pack(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    )


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` written to token files and read back: position, size and checksum of each one's ids."""
    path = run_folder(spark, "token-files")
    write_token_files(read(spark, tables_dir, "documents"), path, vocabulary_file())
    return ids_checksum(read_token_files(spark, path))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with the words that a mix weighted 5, 2 and 1 by source takes of each."""
    mix = mix_sources(read(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with their counts and the verdict of the adaptive quality rules."""
    judged = adaptive_quality(read(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The toxicity model that the labelled ``documents`` outside fold 0 give."""
    labels = read(spark, tables_dir, "labels").where(fold(F.col("doc_id")) != 0)
    return train_toxicity(read(spark, tables_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with their toxicity score; fold 0 is held out from training."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, tables_dir))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with their predicted language; fold 0 is held out from training."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    network = train_language(docs.where(fold(F.col("doc_id")) != 0))
    return identify_language(docs.select("doc_id", "text"), network).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score"
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with their log10 probability under a class bigram model; fold 1 is held out from it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model, scored = train_and_score(docs, fold(F.col("doc_id")) != 1)
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id")) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with the personal data found in their texts."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return find_personal_data(docs, train_tagger(docs)).drop("text")


def neighbour_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed beside their lexical neighbours in sequences of 2,048 tokens, with a checksum of each piece."""
    pieces = retrieval_pack(read(spark, tables_dir, "documents"), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all ``documents``, some with a letter left out, each with the usual word that it is a variant of."""
    return spelling_variants(count_words(read(spark, tables_dir, "documents"), slips=True))


def middle_filling_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` as fill-in-the-middle samples, with checksums of each sample and of the text restored from it."""
    stored = saved(store_frames(read(spark, tables_dir, "documents")), "corpus-frames")
    return sample_digests(fill_in_middle(stored)).withColumnRenamed("units", "n")
