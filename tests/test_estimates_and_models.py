"""Tests that estimates stay within their error bounds and models generalize to held-out data."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

from pyspark.sql.functions import col

from feedworks import EntityMapping
from feedworks.jobs import learning, profiles
from feedworks.jobs.extract import VENDOR_COLUMNS
from feedworks.operators import majority
from feedworks.operators.profiling import stratified_sample
from feedworks.runtime import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal, records, rows


def get_most_common_label(counts: Counter):
    return min(counts, key=lambda label: (-counts[label], label))


def split_train_test(data_dir: str) -> tuple[list[dict], list[dict]]:
    feed = brute_force.read_deduplicated_feed(data_dir)
    train_rows = [row for row in feed if row["delivered_at"] < learning.TRAINING_CUTOFF]
    return train_rows, [
        row for row in feed if row["delivered_at"] >= learning.TRAINING_CUTOFF
    ]


def test_cardinalities_are_within_five_percent(spark, data_dir):
    values = defaultdict(list)
    for row in brute_force.table(data_dir, "carrier_feed"):
        for name in VENDOR_COLUMNS:
            for source_name in (row["source_name"], None):
                values[source_name, name] += [] if row[name] is None else [row[name]]
    estimates = rows(profiles.approx_column_cardinality(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(values.keys())
    for source_name, name, count, estimate in estimates:
        distinct_count = len(set(values[source_name, name]))
        assert count == len(values[source_name, name])
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in brute_force.table(data_dir, "carrier_feed"):
        amount = brute_force.money(row["sales_amt"])
        if amount is not None and math.isfinite(amount):
            groups[
                row["source_name"], row["delivered_at"].date().replace(day=1)
            ].append(amount)
    quantiles_df = profiles.approx_amount_quantiles(spark, data_dir)
    for source_name, month, count, *estimates in rows(quantiles_df):
        amounts = sorted(groups.pop((source_name, month)))
        assert count == len(amounts) and estimates == sorted(estimates)
        for probability, amount in zip((0.01, 0.5, 0.99), estimates):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
    assert not groups


def test_review_sample_contains_source_rows_from_every_stratum(spark, data_dir):
    strata = defaultdict(dict)
    for row in brute_force.read_deduplicated_feed(data_dir):
        amount = brute_force.money(row["sales_amt"])
        strata[row["source_name"], amount is not None and amount >= 0][
            row["row_id"]
        ] = row
    samples = defaultdict(list)
    for row in records(profiles.review_sample(spark, data_dir)):
        samples[row["source_name"], row["is_valid"]].append(row)
    assert samples.keys() == strata.keys()
    for stratum, sample in samples.items():
        stratum_rows, sample_size = strata[stratum], min(25, len(strata[stratum]))
        assert sorted(row["sample_no"] for row in sample) == list(
            range(1, sample_size + 1)
        )
        assert len({row["row_id"] for row in sample}) == sample_size
        assert all(row["stratum_rows"] == len(stratum_rows) for row in sample)
        assert all(
            row["sales_amt"] == stratum_rows[row["row_id"]]["sales_amt"]
            for row in sample
        )


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    population_df = spark.range(20_000).selectExpr("id", "id div 10 AS stratum")

    def sample_ids(df, seed):
        return rows(stratified_sample(df, ["stratum"], "id", 1, seed).select("id"))

    sampled_ids = sample_ids(population_df, 1)
    assert (
        sampled_ids
        == sample_ids(population_df.repartition(3), 1)
        != sample_ids(population_df, 2)
    )
    position_counts = Counter(row_id % 10 for (row_id,) in sampled_ids)
    assert all(150 < position_counts[position] < 250 for position in range(10))


def test_semantic_type_accuracy_meets_pattern_majority_baseline(spark, data_dir):
    train_rows, test_rows = split_train_test(data_dir)
    counts_by_pattern = defaultdict(Counter)
    for row in train_rows:
        for name, label in learning.SEMANTIC_LABELS.items():
            if row[name] is not None:
                counts_by_pattern[brute_force.pattern(row[name])][label] += 1
    test_values = {
        (row["row_id"], name): row[name]
        for row in test_rows
        for name in learning.SEMANTIC_LABELS
        if row[name] is not None
    }
    accuracy_deltas = defaultdict(list)
    predictions_by_value = {}
    for row_id, name, label, predicted in rows(
        learning.learn_semantic_types(spark, data_dir)
    ):
        value = test_values.pop((row_id, name))
        baseline = get_most_common_label(
            counts_by_pattern.get(brute_force.pattern(value), Counter(["none"]))
        )
        accuracy_deltas[label].append((predicted == label) - (baseline == label))
        assert label == learning.SEMANTIC_LABELS[name]
        assert (
            predictions_by_value.setdefault(value, predicted) == predicted is not None
        )
    assert not test_values
    assert all(fmean(deltas) > -0.01 for deltas in accuracy_deltas.values())


def test_category_accuracy_meets_product_majority_baseline(spark, data_dir):
    train_rows, test_rows = split_train_test(data_dir)
    counts_by_product = defaultdict(Counter)
    overall_counts = Counter()
    for row in train_rows:
        if category := brute_force.clean(row["sub_category"]):
            counts_by_product[brute_force.clean(row["prod_id"])][category] += 1
            overall_counts[category] += 1
    rows_by_id = {row["row_id"]: row for row in test_rows}
    accuracy_deltas = []
    for row_id, category, predicted in rows(
        learning.learn_missing_category(spark, data_dir)
    ):
        row = rows_by_id.pop(row_id)
        assert (
            category == (brute_force.clean(row["sub_category"]) or None)
            and predicted in overall_counts
        )
        if category:
            baseline = get_most_common_label(
                counts_by_product.get(brute_force.clean(row["prod_id"]), overall_counts)
            )
            accuracy_deltas.append((predicted == category) - (baseline == category))
    assert not rows_by_id and fmean(accuracy_deltas) >= 0


def test_prediction_falls_back_to_coarser_features(spark):
    train_rows = [
        ("a", "x", "one"),
        ("b", "y", "two"),
        ("c", "y", "two"),
        (None, "z", "three"),
    ]
    train_df = create_local_df(
        spark, train_rows, "fine string, coarse string, label string"
    )
    test_rows = [("a", "y"), ("new", "x"), ("new", "new"), (None, "x")]
    test_df = create_local_df(spark, test_rows, "fine string, coarse string")
    features = [col("fine"), col("coarse")]

    def fit_and_predict(df):
        return majority.predict_labels(
            test_df, majority.fit(df, features, "label"), features, "p"
        )

    labels = ["one", "one", "two", "three"]
    assert_rows_equal(
        fit_and_predict(train_df),
        [(*row, label) for row, label in zip(test_rows, labels)],
    )
    assert_rows_equal(
        fit_and_predict(train_df.limit(0)), [(*row, None) for row in test_rows]
    )


def test_infers_semantic_types_for_new_vendor(spark, generated_dir):
    proposals_df = learning.propose_semantic_types(spark, generated_dir)
    proposals = records(proposals_df.where("source_name = 'yarrowen_new'"))
    inferred_types = {row["column_name"]: row["semantic_type"] for row in proposals}
    assert {
        name: semantic_type
        for name, semantic_type in inferred_types.items()
        if semantic_type != "none"
    } == {
        "Booked On": "date",
        "Since": "date",
        "Contact 1": "phone",
        "Area": "postal",
        "Total Due": "currency",
        "Rollover": "boolean",
    }


def test_draft_mappings_are_valid_and_use_expected_columns(spark, generated_dir):
    drafts_df = learning.draft_vendor_mapping(spark, generated_dir)
    documents = {
        row["content"]
        for row in records(drafts_df.where("source_name = 'yarrowen_new'"))
    }
    columns_by_entity = {
        mapping.entity_name: [spec.source for spec in mapping.columns if spec.source]
        for mapping in map(EntityMapping.from_json, documents)
    }
    assert columns_by_entity["customers"] == [
        "Acct No.",
        "Holder, Full",
        "Contact 1",
        "Area",
    ]
    assert columns_by_entity["policies"] == [
        "contract.ref",
        "Acct No.",
        "Plan",
        "Since",
    ]
    assert columns_by_entity["sales_transactions"] == [
        "Plan",
        "Line",
        "Total Due",
        "Booked On",
    ]


def test_draft_mappings_skip_entities_without_primary_key(spark, odd_dir):
    drafts_df = learning.draft_vendor_mapping(spark, odd_dir).where(
        "source_name = 'newcomer'"
    )
    keyed_entities_df = drafts_df.where(
        "entity_name IN ('customers', 'sales_transactions')"
    )
    assert_rows_equal(
        keyed_entities_df.select("source_name", "target_column", "source_column"),
        [
            ("newcomer", "customer_id", "Acct No."),
            ("newcomer", "customer_name", None),
            ("newcomer", "phone_number", "Tel, Home"),
        ],
    )
