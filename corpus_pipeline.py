"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. The first stage drops texts that are null or contain no letters, and the third
removes duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loadtally.llm import jaccard_join, language, packing, pii, toxicity
from loadtally.sources.tables import read_table, write_table
from loadtally.sources.workspace import make_unique_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or whose language is not among the corpus's language labels."""
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts classified as toxic. Null and empty texts are kept."""
    labels_df = read_table(spark, sf_dir, "labels").filter(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(docs, labels_df))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles (Jaccard threshold 0.8), keeping each group's first row and all blank texts."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.SimilarityConfig(words=5, percent=80)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. No rows are dropped."""
    pseudonymized_df = pii.replace_personal_data(docs, pii.get_session_secret(spark))
    return pseudonymized_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each chunk's token IDs and position in a 1,024-token sequence."""
    return packing.pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory and reading it back."""
    output_dir = make_unique_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
