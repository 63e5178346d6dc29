"""The operators applied to a folder of tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.llm import collocations, common, exact_dedup, html_text, language_id, mixing, packing, quality, simhash, substring_dedup, token_files, toxicity
from promptframe.tables import shared_folder, table


def _remainder(divisor: int) -> Column:
    """Part of the rows that a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def exact_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of equal documents stays, with the size of its group."""
    return exact_dedup.group_copies(table(spark, data_dir, "documents"))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of 2,048 byte-level tokens."""
    encode = packing.byte_bpe_encoder(*(os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json")))
    return packing.pack_documents(docs, encode, end_id=0)


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_for_training(table(spark, data_dir, "documents"))


def simhash_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return simhash.group_near_copies(table(spark, data_dir, "documents"))


def mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    taken, docs = mixing.mix_sources(common.numbered_rows(table(spark, data_dir, "documents")), row_col="row_id")
    words = taken.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return docs.join(words, "row_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def learn_toxicity(spark: SparkSession, data_dir: str) -> toxicity.Tagger:
    """Tagger fitted on the labelled documents that are not held out."""
    return toxicity.learn_tagger(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(_remainder(5) != 0))


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and spans of every document; a fifth of them is held out from learning."""
    scores = toxicity.score_toxicity(table(spark, data_dir, "documents"), learn_toxicity(spark, data_dir))
    return scores.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", "predicted", "spans")


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, distances and verdict of every document."""
    return quality.judge_quality(table(spark, data_dir, "documents"))


def substring_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the passages of earlier ones."""
    left = substring_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document, from token files written and read again."""
    folder = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, data_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = table(spark, data_dir, "documents")
    reader = language_id.learn_reader(docs.where(_remainder(4) != 2))
    found = language_id.identify_language(docs, reader)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def html_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_text.extract_text(table(spark, data_dir, "pages"), html_text.train_labeller())
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def collocations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language."""
    return collocations.mine_collocations(table(spark, data_dir, "documents"))
