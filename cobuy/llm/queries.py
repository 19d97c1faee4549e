"""Queries over the text tables, each a function of a session and a table folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.decontamination import find_passages
from cobuy.llm.embedding_whitening import whiten
from cobuy.llm.language_mixture import identify_languages, learn_languages
from cobuy.llm.line_cleaning import clean_lines
from cobuy.llm.main_text import extract_main_text
from cobuy.llm.mixing import mix_sources
from cobuy.llm.quality_score import fit_model, labelled_sample, score_quality
from cobuy.llm.shingle_join import near_duplicates
from cobuy.llm.suffix_tree_lm import score_texts
from cobuy.llm.tables import read_table
from cobuy.llm.token_alignment import align_tokenizers
from cobuy.llm.token_files import read_token_files, token_file_index, write_token_files
from cobuy.llm.url_filter import judge_urls, site_rules, unwanted_rules
from cobuy.llm.web_archive import archive_pages, new_archive_folder, read_archives
from cobuy.sources.store import new_run_dir


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.9 on three-word shingles."""
    docs = read_table(spark, source_dir, "documents")
    return near_duplicates(docs, shingle_words=3, similarity="0.9").select("doc_id", "n_shingles", "component_id")


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures and the verdict of line-first cleaning for every document."""
    cleaned = clean_lines(read_table(spark, source_dir, "documents"))
    return cleaned.select("row.doc_id", "measures.*", "base_failed", "kept")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten-word benchmark passages in every document: words hit and items found."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, source_dir, "benchmark"), window=10)
    span_sizes = F.transform("passages.spans", lambda s: s["end"] - s["start"])
    items = F.array_sort(F.transform("passages.items", lambda x: x.cast("string")))
    n_hit = F.aggregate(span_sizes, F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select(
        "row.doc_id",
        "passages.n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources by weights 3, 1, 2 takes of every document."""
    return mix_sources(read_table(spark, source_dir, "documents")).drop("text_hash", "source")


def token_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encodes every document to ORC files and indexes what the files hold."""
    path = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, source_dir, "documents"), path)
    return token_file_index(read_token_files(spark, path))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read_table(spark, source_dir, "pages"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives every web page and lists the records read back from the archives."""
    packages = archive_pages(read_table(spark, source_dir, "pages"), new_archive_folder(spark))
    return read_archives(packages, payloads=False).drop("url")


def fold(doc_id: str, folds: int) -> Column:
    """Hold-out fold of a document, from the CRC-32 of its id as text; null without an id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main language of every document, learned from two thirds of them."""
    docs = read_table(spark, source_dir, "documents")
    model = learn_languages(docs.where(fold("doc_id", 3) != 1))
    found = identify_languages(docs.select("doc_id", "text"), model)
    held_out = F.coalesce(fold("row.doc_id", 3) == 1, F.lit(False))
    return found.select("row.doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = score_quality(docs, fit_model(*labelled_sample(docs, labels)))
    return scored.select(
        "row.doc_id",
        F.coalesce(fold("row.doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_texts(docs, learn=fold("doc_id", 7) != 2)
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", 7) == 2, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, with unit variance."""
    return whiten(read_table(spark, source_dir, "embeddings"), components=4)


# Sites and folders with a fixed verdict, whatever the patterns for unwanted pages say.
SITE_VERDICTS = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to keep each web page, judged by its URL alone.

    ``rule`` is the site or folder that decided; without one, patterns for
    unwanted pages do.
    """
    rules = spark.createDataFrame(site_rules(*SITE_VERDICTS) + unwanted_rules(), "pattern string, verdict string, rank int")
    judged = judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url"), rules)
    return judged.select(
        "row.page_id",
        "host",
        "path",
        F.when(F.col("decision.rank") == 1, F.substr("decision.pattern", F.lit(3))).alias("rule"),
        F.coalesce("decision.verdict", F.lit("allow")).alias("verdict"),
    )


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How byte-level and sentence-piece tokens relate in every document."""
    return align_tokenizers(read_table(spark, source_dir, "documents"))
