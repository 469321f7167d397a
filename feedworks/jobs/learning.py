"""Jobs that train on mapped feeds to impute missing values and onboard new vendors."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, substring_index

from feedworks.config.mapping_catalog import unmapped_headers
from feedworks.functions.paths import parent_folder
from feedworks.functions.text import clean_text, null_if_empty, value_pattern
from feedworks.jobs.extract import VENDOR_COLUMNS, build_period_filters, read_feed
from feedworks.jobs.sandbox import Sandbox
from feedworks.operators import majority
from feedworks.operators.lines import extract_file_headers, explode_cells
from feedworks.operators.matching import score_column_similarity, format_features
from feedworks.operators.profiling import cells
from feedworks.plans import drafting
from feedworks.runtime import materialize

logger = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)

# Semantic type label for each vendor column used as training data.
SEMANTIC_LABELS = {
    "phone": "phone",
    "postal": "postal",
    "start_date": "date",
    "transaction_date": "date",
    "sales_amt": "currency",
    "auto_renew": "boolean",
    "cust_id": "none",
    "cust_name": "none",
    "sub_category": "none",
}


def learn_semantic_types(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a semantic type classifier on value formats and apply it to held-out rows.

    Returns one row per value delivered at or after ``training_ends``, with its actual and predicted
    type. The model is saved to the ``models.semantic_types`` table for reuse on other feeds.
    """
    sandbox = Sandbox(spark, data_dir)
    train_df, test_df = _split_by_delivery_time(
        sandbox.table("carrier_feed"), list(SEMANTIC_LABELS), training_ends
    )
    model = _train_semantic_type_model(sandbox, train_df)
    predictions_df = _predict_semantic_type(
        _build_labelled_cells(test_df), model, "predicted_type"
    )
    return predictions_df.select(
        "row_id", "column_name", "semantic_type", "predicted_type"
    )


def propose_semantic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the ``semantic_types`` mapping section for unmapped vendors.

    Returns one row per vendor and column, with the most frequently predicted type and its
    ``agreement``.
    """
    sandbox = Sandbox(spark, data_dir)
    model = _train_semantic_type_model(sandbox, read_feed(spark, data_dir))
    cells_df = _read_unmapped_vendor_cells(sandbox)
    predictions_df = _predict_semantic_type(cells_df, model, "semantic_type")
    votes_df = predictions_df.groupBy(
        "source_name", "column_name", "semantic_type"
    ).count()
    return majority.majority_vote(
        votes_df, ["source_name", "column_name"], "semantic_type"
    )


def learn_missing_category(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict sale categories from earlier sales, to impute missing values and spot mislabels.

    Predicts from the product sold. Unseen products fall back to the policy's product, then to the
    most frequent category. Returns one row per sale delivered at or after ``training_ends`` and
    logs the accuracy on those sales.
    """
    sandbox = Sandbox(spark, data_dir)
    feed_df = sandbox.table("carrier_feed")
    product_columns = ["prod_id", "product_id"]
    features = [clean_text(col(name)) for name in product_columns]
    train_df, test_df = (
        split_df.withColumn("category", null_if_empty(clean_text(col("sub_category"))))
        for split_df in _split_by_delivery_time(
            feed_df, [*product_columns, "sub_category"], training_ends
        )
    )
    model_table = sandbox.warehouse.table("models", "categories")
    model_table.put(majority.fit(train_df, features, "category"))

    predictions_table = sandbox.warehouse.table("gold", "predicted_categories")
    predictions_df = majority.predict_labels(
        test_df, model_table.read(), features, "predicted_category"
    )
    predictions_table.put(
        predictions_df.select("row_id", "category", "predicted_category")
    )
    metrics = majority.accuracy(
        predictions_table.read(), "category", "predicted_category"
    ).first()
    logger.info(
        "Category accuracy on %d later sales: %s", metrics.labelled, metrics.accuracy
    )
    return predictions_table.read()


def draft_vendor_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft mapping files for the vendors that have no usable mapping yet.

    Returns one row per drafted silver column, with the vendor's column, the mapped column it
    ``resembles``, their similarity score, and the path and ``content`` of the draft.
    """
    sandbox = Sandbox(spark, data_dir)
    mapped_cells_df = cells(sandbox.table("carrier_feed"), [], VENDOR_COLUMNS).dropna()
    scores_df = score_column_similarity(
        _read_unmapped_vendor_cells(sandbox), mapped_cells_df
    )
    templates = drafting.templates(sandbox.table("mapping_files"), VENDOR_COLUMNS)
    return drafting.draft_mappings(scores_df, templates, sandbox.files)


def _split_by_delivery_time(
    feed_df: DataFrame, columns: list[str], cutoff: datetime
) -> list[DataFrame]:
    """Split the feed into deduplicated rows delivered before ``cutoff`` and at or after it."""
    return [
        feed_df.where(period_filter).select("row_id", *columns).distinct()
        for period_filter in build_period_filters("delivered_at", [cutoff])
    ]


def _build_labelled_cells(rows: DataFrame) -> DataFrame:
    label_map = map_from_arrays(
        lit(list(SEMANTIC_LABELS)), lit(list(SEMANTIC_LABELS.values()))
    )
    cells_df = cells(rows, ["row_id"], list(SEMANTIC_LABELS)).dropna()
    return cells_df.withColumn("semantic_type", label_map[col("column_name")])


def _train_semantic_type_model(sandbox: Sandbox, train_df: DataFrame) -> DataFrame:
    model_table = sandbox.warehouse.table("models", "semantic_types")
    pattern = value_pattern(col("value")).alias("pattern")
    patterns_df = _build_labelled_cells(train_df).select(pattern, "semantic_type")
    model_table.put(
        majority.fit(patterns_df, format_features(col("pattern")), "semantic_type")
    )
    return model_table.read()


def _predict_semantic_type(values: DataFrame, model: DataFrame, name: str) -> DataFrame:
    patterns_df = values.withColumn("pattern", value_pattern(col("value")))
    return majority.predict_labels(
        patterns_df, model, format_features(col("pattern")), name, "none"
    )


def _read_unmapped_vendor_cells(sandbox: Sandbox) -> DataFrame:
    """Read the cell values from all files of vendors without a usable mapping.

    ``source_name`` is derived from each file's parent folder.
    """
    lines_df = sandbox.table("landing_lines")
    source_name = substring_index(parent_folder(col("file_path")), "/", -1)
    headers_df = materialize(
        extract_file_headers(lines_df).withColumn("source_name", source_name)
    )
    config_dfs = sandbox.table("control_table"), sandbox.table("mapping_files")
    return explode_cells(
        lines_df, unmapped_headers(*config_dfs, headers_df), ["source_name"]
    )
