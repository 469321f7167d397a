"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one and is materialized as Parquet on shared
storage, so executor loss never recomputes an earlier stage. All stages but the last preserve the
input columns, regardless of their names. Null text is treated as empty, null and duplicate ids are
left unchanged, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from feedworks.llm.batches import limit_arrow_batch_size
from feedworks.llm.corpus import temp_column_name
from feedworks.llm.decontamination import decontaminate
from feedworks.llm.jaccard_join import deduplicate_by_cluster
from feedworks.llm.jobs import read_table, toxicity_model, training_pieces
from feedworks.llm.secret_scan import BlobLedger, redact_secrets
from feedworks.llm.toxicity import drop_toxic_documents
from feedworks.runtime import materialize, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    limit_arrow_batch_size(spark)
    return drop_toxic_documents(docs, toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster of exact and near duplicates, and drop duplicate rows."""
    limit_arrow_batch_size(spark)
    return deduplicate_by_cluster(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    limit_arrow_batch_size(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` where the text length changes."""
    ledger = BlobLedger(spark, new_scratch_path(spark, "ledger"))
    original_length_col = temp_column_name("length")
    redacted_df = redact_secrets(
        docs.withColumn(original_length_col, length("text")), ledger
    )
    n_chars = when(length("text") != col(original_length_col), length("text"))
    return redacted_df.withColumn("n_chars", coalesce(n_chars, "n_chars")).drop(
        original_length_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's token ids and position in a sequence."""
    limit_arrow_batch_size(spark)
    return training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
