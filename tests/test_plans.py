"""Physical plans stay in the JVM, prune and push down, and never pair rows blindly."""

import pytest

from scour.jobs import golf, income, life


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [
    income.highest_income_states, income.income_by_city, income.top_states_by_land, income.income_detail,
    life.life_by_year, life.cumulative_mortality, life.life_vs_bmi, golf.score_to_par, golf.rounds_clean_changes,
    golf.rounds_audit_findings, income.income_surplus_rows, life.life_interpolation_preview,
]


@pytest.mark.parametrize("job", CORE, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_filter_reaches_the_scan(spark, sf001):
    df = income.income_detail(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(mean), Not(EqualTo(mean,0))" in text or "Not(EqualTo(mean,0))" in text


def test_projection_reaches_the_scan(spark, sf001):
    df = income.top_states_by_land(spark, sf001)
    text = plan_text(df)
    # only the dedup key, its order and the summed columns are read
    assert "ReadSchema: struct<row_id:bigint,id:bigint,state_name:string,aland:bigint,awater:bigint>" in text


def test_windows_are_partitioned(spark, sf001):
    for job in (income.income_surplus_rows, life.cumulative_mortality, life.life_interpolation_preview):
        logical = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert "Window" in logical
        assert "SinglePartition" not in plan_text(job(spark, sf001))


def test_panel_cleaning_shuffles_twice(spark, sf001):
    from scour.plans import life as plan
    from scour.sources.tables import Tables

    df = plan.clean_life(Tables(spark, sf001).life_expectancy)
    executed = df._jdf.queryExecution().executedPlan().toString()
    # one shuffle for the (trimmed) dedup, one shared by the status and neighbour windows
    assert executed.count("Exchange hashpartitioning") == 2


def test_collated_groups_pre_aggregate_by_exact_spelling(spark, sf001):
    text = plan_text(income.highest_income_states(spark, sf001))
    # the exact spelling is hash-aggregated before the collated, sort-based step
    assert "HashAggregate(keys=[state_name#" in text
    assert text.index("SortAggregate") < text.index("HashAggregate(keys=[state_name#")


def test_join_input_keeps_its_partitioning(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(income.income_detail(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # locations are shuffled once, by the dedup; the join reuses that partitioning
    assert text.count("Exchange hashpartitioning(id#") == 1
    assert text.count("Exchange hashpartitioning(_stats_id#") == 1
    assert "SortMergeJoin" in text and "Union" not in text


@pytest.mark.parametrize("job", [golf.score_by_par, golf.score_type_counts], ids=lambda j: j.__name__)
def test_rounds_are_aggregated_before_the_course_join(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    below_join = plan[plan.index("Join Inner"):]
    assert "Aggregate [course#" in below_join


def unpartitioned_windows(df):
    """Names of Window nodes in the optimised plan that have no partition spec."""
    found, stack = [], [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            found.append(node.toString())
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return found


def test_every_job_stays_in_the_jvm_and_never_pairs_blindly(spark, sf0001):
    from scour.__main__ import available_jobs

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # the check does see a window over the whole table
    whole = spark.range(3).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(whole)
    jobs = available_jobs()
    assert len(jobs) > 60
    for name, job in sorted(jobs.items()):
        df = job(spark, sf0001)
        text = plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (name, bad)
        # a window without a partition spec would pull the whole table into one task
        assert unpartitioned_windows(df) == [], name


def test_command_line_lists_jobs(capsys):
    from scour.__main__ import main

    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "highest_income_states" in out and "rounds_clean" in out


def test_orphans_are_found_without_a_join(spark, sf001):
    text = plan_text(income.income_stats_orphans(spark, sf001))
    assert "Join" not in text and text.count("Exchange") == 1
