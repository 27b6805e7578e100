"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. Stages
preserve all input columns regardless of their names and return an empty DataFrame for empty input.
Texts are processed in full, without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from mintcurve.llm.decontamination import drop_contaminated
from mintcurve.llm.documents import stored
from mintcurve.llm.exact_dedup import drop_exact_duplicates
from mintcurve.llm.jaccard_join import JaccardJoinConfig, drop_near_duplicates
from mintcurve.llm.language import fit_languages
from mintcurve.llm.mixing import mix_sources
from mintcurve.llm.queries import STANDARD_MIXTURE, read_corpus_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text can be classified as one of the corpus's labelled languages.

    Drops texts that are null, empty or have no letters, ambiguous fragments, and texts in a script
    absent from the labelled data. A null or incorrect ``lang`` does not cause a row to be dropped.
    Duplicate rows are kept or dropped together.
    """
    return fit_languages(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id.

    Null text is treated as empty, and null ids rank last.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster.

    Texts are clustered at an 80% Jaccard similarity threshold on five-word shingles. Texts with no
    words never match and are kept. Null ids rank last, and duplicate rows are collapsed into one.
    """
    return drop_near_duplicates(docs, JaccardJoinConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table in ``sf_dir``.

    All other rows are kept, including duplicates and rows with null or empty text.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows, up to three copies each, to approximate each source's target share of words.

    Null is treated as a separate source. Texts with no words are dropped, and duplicate rows are
    sampled identically.
    """
    return mix_sources(docs, STANDARD_MIXTURE)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared directory and read by the next stage.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
