"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage consumes the output of the previous one. Its result is written as Parquet to shared storage and read
back, so losing an executor only requires recomputing its share of the current stage.

Edge cases: null and empty texts are dropped by the quality rules. Null ids sort last, a null source or language
is treated as a regular value, and rows with the same id and text are kept or dropped together.
Columns outside ``DOCUMENT_COLUMNS`` are dropped, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.corpus import read_table
from grantlens.llm.decontamination import drop_contaminated
from grantlens.llm.line_dedup import delete_repeated_lines
from grantlens.llm.mixing import default_marginals, mix
from grantlens.llm.quality_rules import filter_good_documents
from grantlens.llm.simhash import drop_near_duplicates
from grantlens.session import new_output_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the weakly supervised quality rules reject."""
    return filter_good_documents(docs.select(DOCUMENT_COLUMNS))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and line sequences, keeping the first occurrence, and drop documents left blank."""
    return (
        delete_repeated_lines(docs.select(DOCUMENT_COLUMNS))
        .filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
                F.col("n_chars")
            ),
        )
        .select(DOCUMENT_COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of SimHash near duplicates."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a balanced mix of documents, each with its sampling ``probability``."""
    return (
        mix(docs.select(DOCUMENT_COLUMNS), default_marginals())
        .filter("sampled")
        .drop("cell", "sampled")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``, writing each stage's output under ``output_dir``."""
    output_dir = output_dir or new_output_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet(
            f"{output_dir}/{stage_name}.parquet"
        )
        docs = read_table(spark, output_dir, stage_name)
    return docs
