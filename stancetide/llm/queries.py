"""Predefined corpus queries. Each takes a session and a data directory and scans full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.llm import toxicity
from stancetide.llm.corpus import read_table
from stancetide.llm.decontamination import find_contamination
from stancetide.llm.exact_dedup import find_exact_duplicates
from stancetide.llm.html_extraction import extract_main_text
from stancetide.llm.licenses import scan_licenses
from stancetide.llm.line_dedup import drop_repeated_runs
from stancetide.llm.pii import replace_pii
from stancetide.llm.sentence_pieces import encode_pieces
from stancetide.llm.simhash import find_near_duplicates
from stancetide.llm.tokenizer_files import resolve_tokenizer_path
from stancetide.llm.toxicity_training import fit_tagger, collect_labelled_sample

PIECE_MODEL = "piece_bpe_32k.model"

SURROGATE_KEY_CONFIG = "spark.stancetide.surrogates.secret"
_DEMO_SURROGATE_KEY = "public key for trial runs"


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the matching sentences as evidence."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.drop("text")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the runs of lines that occur earlier in the corpus."""
    return drop_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), verify=True).drop(
        "text"
    )


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates.

    Set `spark.stancetide.surrogates.secret` for data that will be shared. Otherwise a publicly
    known demo key is used, which lets anyone confirm a guess at an original value.
    """
    key = spark.conf.get(SURROGATE_KEY_CONFIG, _DEMO_SURROGATE_KEY).encode()
    pseudonymized = replace_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    return pseudonymized.withColumn("n_entities", F.size("pii_spans").cast("bigint"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document id and the size of each document's exact-duplicate group."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, excluding held-out labels from training."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_tagger(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def train_toxicity_tagger(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityTagger:
    """Train a tagger on the labels in `data_dir`, excluding the 25% held out for testing."""
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~_is_held_out())
    )
    return fit_tagger(
        collect_labelled_sample(read_table(spark, data_dir, "documents"), labels)
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
