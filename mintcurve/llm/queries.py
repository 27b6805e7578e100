"""Named queries that run each corpus operator over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintcurve.llm.decontamination import find_contamination
from mintcurve.llm.exact_dedup import exact_duplicates
from mintcurve.llm.jaccard_join import JaccardJoinConfig, jaccard_components
from mintcurve.llm.language import fit_languages
from mintcurve.llm.licenses import scan_licenses
from mintcurve.llm.mixing import Mixture, allocate_copies, cycling_weights
from mintcurve.llm.quality import fit_quality
from mintcurve.llm.substring_dedup import remove_duplicate_substrings

# Weights cycle through 5, 2, 1 in source name order. The budget equals the corpus word count,
# with at most three copies of each document.
STANDARD_MIXTURE = Mixture(cycling_weights([5, 2, 1]), budget=1.0, max_copies=3)

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``<sf_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document and report the removed spans."""
    return remove_duplicate_substrings(read_corpus_table(spark, sf_dir))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, the benchmark items that it contains."""
    benchmark_items = read_corpus_table(spark, sf_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, sf_dir), benchmark_items)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, training on 80% of the labels and holding out the rest."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    classifier = fit_quality(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(1, of=3)
    predictions = fit_languages(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect license notices in each document."""
    return scan_licenses(read_corpus_table(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under the standard mixture."""
    return allocate_copies(read_corpus_table(spark, sf_dir), STANDARD_MIXTURE)


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    digest = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    groups = exact_duplicates(
        read_corpus_table(spark, sf_dir), carry={"text_sha256": digest}
    )
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", "carried.text_sha256"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity on 4-word shingles."""
    config = JaccardJoinConfig(shingle_words=4, threshold=0.85)
    return jaccard_components(read_corpus_table(spark, sf_dir), config)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``of`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
