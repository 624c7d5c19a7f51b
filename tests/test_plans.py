"""Physical plans: pruned scans, pushed filters and as few shuffles as the query needs."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from mercado.operators import changes, orders, summaries
from mercado.plans import relational
from mercado.sources.tables import read_source


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_category_summary_is_one_job_with_one_shuffle(spark, sf_dir, capsys):
    plan = plan_text(summaries.summary_by_category(relational.clean_plan(spark, sf_dir)), capsys)
    # Each dimension scan reads only the columns the summary needs.
    assert "ReadSchema: struct<customer_id:bigint>" in plan
    assert "ReadSchema: struct<product_id:bigint,category:string,price:decimal(10,2)>" in plan
    assert "ReadSchema: struct<customer_id:bigint,product_id:bigint,quantity:int,discount_pct:decimal(5,2)>" in plan
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(product_id)]" in plan
    # Partial aggregation before the single hash exchange on the category.
    assert len(re.findall(r"(?<!Broadcast)Exchange \(", plan)) == 1
    assert "partial_count" in plan and "partial_sum" in plan


def test_star_join_without_broadcast_shuffles_each_side_once(spark, sf_dir, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = relational.clean_plan(spark, sf_dir)
        plan = plan_text(summaries.summary_by_city(clean), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "BroadcastExchange" not in plan
    # At most: both sides of each of the two joins, plus the aggregate.
    assert len(re.findall(r"(?<!Broadcast)Exchange \(", plan)) <= 5


def test_feed_orders_scan_only_the_post_keys(spark, sf_dir, capsys):
    pedidos = orders.build_pedidos(read_source(spark, sf_dir, "feed_posts"), read_source(spark, sf_dir, "feed_users"))
    plan = plan_text(pedidos, capsys)
    assert "ReadSchema: struct<id:bigint,userId:bigint>" in plan
    assert "ReadSchema: struct<id:bigint,name:string,email:string>" in plan
    # No Python in the plan: the seeded columns are JVM expressions.
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_latest_changes_combine_before_the_shuffle(spark, sf_dir, capsys):
    plan = plan_text(changes.latest_changes(read_source(spark, sf_dir, "order_changes")), capsys)
    assert "partial_max_by" in plan
    assert len(re.findall(r"(?<!Broadcast)Exchange \(", plan)) == 1


def test_a_user_with_half_of_the_posts_is_spread_over_tasks(spark):
    posts = spark.range(4000).selectExpr("id", "if(id % 2 = 0, 7, id) as userId")
    users = spark.range(4000).selectExpr("id", "concat('n', id) as name", "cast(null as string) as email")
    heavy = orders.heavy_users(posts, 8)
    assert heavy == [7]
    keys = orders.order_keys(posts)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        tasks = {}
        for found in ([], heavy):
            joined = orders.join_users_left(keys, users, found)
            rows = joined.select("order_id", "user_id", "nombre", F.spark_partition_id().alias("task")).collect()
            assert len(rows) == 4000 and all(r.nombre == f"n{r.user_id}" for r in rows)
            tasks[bool(found)] = max(Counter(r.task for r in rows).values())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tasks[False] > 2000 and tasks[True] < 1200
