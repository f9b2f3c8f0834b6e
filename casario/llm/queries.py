"""Queries that run the corpus operators with production settings on a data directory's tables."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.llm.corpus import read_corpus_table
from casario.llm.exact_dedup import ExactDedup
from casario.llm.licenses import fit_license_model, scan_licenses
from casario.llm.main_text import extract_main_text
from casario.llm.mixing import MixLevel, MixConfig, mix_sources, map_labels
from casario.llm.near_dedup import NearDedup
from casario.llm.packing import tokenize_and_chunk, pack_chunks
from casario.llm.passages import remove_repeated_passages
from casario.llm.quality import MAX_REPEATED_PERCENT, MIN_WORDS, check_quality
from casario.llm.subwords import SubwordClassifier
from casario.llm.token_counts import count_tokens
from casario.llm.toxicity import fit_toxicity, score_toxicity

TOKEN_LIMIT = 512

# Keep the latest document among exact duplicates.
EXACT_DEDUP = ExactDedup(keep="largest")

REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Maps each curated source to its domain. All other sources default to web text.
SOURCE_DOMAINS = {
    "src1": "books",
    "src2": "books",
    "src3": "books",
    "src4": "news",
    "src5": "news",
    "src6": "news",
    "src7": "news",
    "src8": "encyclopedia",
}

MIX_LEVELS = (
    MixLevel("domain", {"web": 0.45, "books": 0.2, "news": 0.2, "encyclopedia": 0.15}),
    MixLevel("lang", {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}, default=0.02),
    MixLevel("source"),
)
TRAINING_MIX = MixConfig(MIX_LEVELS, corpus_share=1.0, max_epochs=4)


def get_all_corpus_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every ``run_<name>`` function in this module, keyed by ``<name>``."""
    function_names = filter(lambda name: name.startswith("run_"), globals())
    return {name.removeprefix("run_"): globals()[name] for name in function_names}


def get_crosscheck_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, the DuckDB statement that the tests validate a query against."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def with_domain(documents: DataFrame) -> DataFrame:
    """Add the `domain` of each document's source."""
    return documents.withColumn(
        "domain", map_labels(F.col("source"), SOURCE_DOMAINS, "web")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out from training for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(documents: DataFrame, data_dir: str) -> SubwordClassifier:
    """Train a toxicity classifier on the labels in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity(documents, labels.where(~is_held_out()))


def build_checksummed_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize and chunk the documents, adding a CRC-32 checksum of each chunk's token ids."""
    return tokenize_and_chunk(documents).withColumn("ids_crc32", F.crc32("ids"))


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify, for every document, which exact duplicate of its text is retained."""
    marked = EXACT_DEDUP.mark(read_corpus_table(spark, data_dir, "documents"))
    return marked.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that are over the limit."""
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence family and the paragraphs that state it."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(documents, fit_license_model(documents))


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and mark which member is retained."""
    return NearDedup().mark(read_corpus_table(spark, data_dir, "documents"))


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_passages(documents.select("doc_id", "text"))


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix, with one row per document for each epoch it is used in."""
    mixed = mix_sources(
        with_domain(read_corpus_table(spark, data_dir, "documents")), TRAINING_MIX
    )
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether it passes the quality rules."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = ((n_words < MIN_WORDS) | is_repetitive).alias("base_failed")
    checked = check_quality(documents, report=REPORTED_MEASURES)
    return checked.select("doc_id", *REPORTED_MEASURES, base_failed, "kept")


def run_html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into training sequences and return each chunk's placement."""
    chunks = build_checksummed_chunks(read_corpus_table(spark, data_dir, "documents"))
    return pack_chunks(chunks.drop("ids"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, train_toxicity_model(documents, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
