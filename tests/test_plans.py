"""Physical-plan properties: one scan per analytic, no Python evaluation, no product joins."""

import os

from postlens.plans import posts, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stance_counts_scan_once_without_python(spark, data_root):
    plan = plan_text(posts.run_stance_post_counts(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = posts.run_hashtag_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<hashtagEntities:array<struct<text:string>>>" in plan


def test_reports_avoid_products_and_python(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for run in (reports.run_stance_time_series, reports.run_hashtag_cooccurrence, reports.run_account_tag_matrix,
                reports.run_stance_by_province, reports.run_match_location_terms, posts.run_hashtag_distribution):
        plan = plan_text(run(spark, base))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, run.__name__
        assert "EvalPython" not in plan, run.__name__


def all_runs():
    from postlens.plans import jobs
    runs = []
    for module in (posts, reports, jobs):
        for name in sorted(dir(module)):
            if name.startswith("run_") and name != "run_stance_text_classifier":
                runs.append(getattr(module, name))
    return runs


def test_no_query_plans_a_product_or_python(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for run in all_runs():
        plan = plan_text(run(spark, base))
        assert "CartesianProduct" not in plan, run.__name__
        assert "BroadcastNestedLoopJoin" not in plan, run.__name__
        assert "EvalPython" not in plan and "PythonUDF" not in plan, run.__name__
