"""Physical plans: work stays in the JVM, and scans read only what they need."""

import contextlib
import io

import pytest

from sparkworks.plans import dimension, files, images, logs, orders, review_model, reviews, screenings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
CROSS_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")

# Every job except the three pixel jobs, which decode and resize in NumPy by design.
JOBS = [
    logs.log_hour_histogram, logs.log_line_hours, logs.log_malformed_lines, logs.log_histogram_stream,
    logs.log_action_counts, files.text_whole_files, files.text_file_line_counts, files.text_explode_lines,
    files.file_arrival_line_counts, files.text_duplicate_files, dimension.scd2_apply_round,
    dimension.scd2_apply_sql, dimension.scd2_close_versions, dimension.scd2_new_versions,
    dimension.dob_update_rejects, dimension.dim_history_sorted, dimension.dim_as_of,
    dimension.dim_history_check, orders.orders_typed, orders.order_csv_payload_parse, orders.order_preview,
    orders.order_window_counts_by_order_time, orders.order_stream_window_counts, orders.order_stream_parse,
    orders.order_replay_batches, orders.order_publish, orders.order_generate, orders.order_amount_by_product,
    orders.order_late_messages, reviews.review_typed, reviews.review_calendar_features,
    reviews.review_part_of_day_index, reviews.review_null_profile, reviews.review_prepare,
    reviews.review_cleaning_counts, reviews.review_class_counts, reviews.review_column_medians,
    reviews.review_feature_correlation, reviews.review_tokens, reviews.review_term_counts,
    reviews.review_document_frequency, reviews.review_tfidf, reviews.review_rating_by_business,
    review_model.review_rating_model, screenings.screening_typed, screenings.screening_split,
    screenings.screening_centered_features, screenings.screening_unit_norm_features,
    screenings.screening_correlation_matrix, images.image_catalog, images.image_top_class,
    images.image_modal_prediction, images.image_model_comparison, images.image_model_metrics,
    images.tensor_channels_last, images.tensor_write_by_label, reviews.review_top_terms_by_rating,
    screenings.screening_outcome_profile, dimension.dim_change_activity, images.image_label_counts,
    images.image_model_running_metrics, orders.order_window_counts_watermarked,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_jvm_only_and_no_cross_joins(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not [n for n in PYTHON_NODES + CROSS_JOINS if n in plan]


def test_scans_are_pruned_and_filtered(spark, small_dir):
    plan = plan_of(logs.log_hour_histogram(spark, small_dir))
    assert "ReadSchema: struct<line:string>" in plan and "PushedFilters: [IsNotNull(line)" in plan
    plan = plan_of(orders.order_window_counts_by_order_time(spark, small_dir))
    assert "ReadSchema: struct<msg_value:binary>" in plan
    plan = plan_of(dimension.dob_update_rejects(spark, small_dir))
    assert "EqualTo(change_date,12-03-2023)" in plan
    tree = plan_of(reviews.review_null_profile(spark, small_dir)).split("\n\n")[0]
    assert tree.count("Exchange") == 1  # one pass: partial aggregates, then one tiny exchange
