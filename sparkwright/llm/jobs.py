"""Corpus jobs: each binds one operator to the tables under ``root`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.alignment import add_support, align_tokens, link_support, vocabulary_width
from sparkwright.llm.decontamination import contaminated
from sparkwright.llm.html_text import extract_main_text
from sparkwright.llm.language import language, train
from sparkwright.llm.language_model import score_texts
from sparkwright.llm.manifest import digest, fold, prove, rank_leaves, write_manifest
from sparkwright.llm.mixing import mix_sources
from sparkwright.llm.near_duplicates import near_duplicates
from sparkwright.llm.quality import resample
from sparkwright.llm.reputation import judge_urls
from sparkwright.llm.sharding import shard_documents
from sparkwright.llm.token_files import read_tokens, write_tokens
from sparkwright.llm.vectors import near_vectors
from sparkwright.session import checkpointed, fresh_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold by its id alone; null ids have none."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards by a hash of the id alone, so that a 17th shard takes rows only into itself."""
    placed = shard_documents(_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold at least 80% of the five-word shingles of a benchmark item, with the item."""
    return contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document at a shingle similarity of 85%, and the one to keep."""
    return near_duplicates(_table(spark, root, "documents"), similarity_percent=85)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words every document gives to a mix of one and a half times all words, with sources weighing 5, 2, 1 in turn."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from three of four folds of the labelled ones."""
    docs = _table(spark, root, "documents")
    model = train(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_selection(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likelihood ratio of good text to raw text, and whether resampling selects it."""
    return resample(_table(spark, root, "documents"), _table(spark, root, "labels"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page, without menus, notices, adverts and other furniture."""
    return extract_main_text(_table(spark, root, "pages"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The number of near-equal vectors of every embedding at a cosine of 0.95, and its group."""
    return near_vectors(_table(spark, root, "embeddings"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model of six of seven folds of the corpus."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    scores = score_texts(docs, _fold(7) != 2)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of every document as compressed files and read place, count and checksum back from them.

    The vocabulary is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR.
    """
    path = fresh_dir(spark, "tokens")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_tokens(_table(spark, root, "documents"), path, os.path.join(folder, "byte_bpe_50k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document against one digest of the table, and show that altered texts fail.

    The documents with an even checksum of their id are checked without their line feeds, as a
    copy damaged on its way would be.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    leaves = _table(spark, root, "documents").select(
        "doc_id", "source", digest(*fields, "text").alias("leaf"), F.when(altered != F.col("text"), digest(*fields, altered)).alias("copy"))
    leaves = rank_leaves(leaves, "source", ["doc_id", "leaf"])
    manifest = write_manifest(leaves, fresh_dir(spark, "manifest"))
    proofs = prove(manifest, leaves.select("tree", "place", F.struct("doc_id", "copy").alias("item")))
    return proofs.select(
        "item.doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"),
        F.sha2(F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), ""), 256).alias("proof_sha256"),
        fold(F.coalesce("item.copy", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its address: by rule where one fits, else by its host's labelled pages.

    A page's label is the one whose id equals its own; low quality and toxic pages are bad.
    """
    labels = _table(spark, root, "labels").groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    pages = _table(spark, root, "pages").select("page_id", "url")
    judged = judge_urls(pages.join(labels, F.col("page_id") == F.col("_labelled"), "left").select("page_id", "url", "bad"), URL_RULES)
    return judged.select("page_id", "judged.*")


def document_token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups and links between the tokens of two tokenizers in every document, and how common the links are.

    The vocabularies are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``tokenizer_dir``, by default the
    folder named by TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(_table(spark, root, "documents").select("doc_id", F.monotonically_increasing_id().alias("row"), "text"), *files)
    sha = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = checkpointed(aligned.withColumn("groups_sha256", sha).drop("groups"))
    found = add_support(aligned, link_support(aligned, vocabulary_width(*files)), "row")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
