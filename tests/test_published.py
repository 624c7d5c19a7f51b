"""Loads replace their tables all at once, count what they reject, and leave the old ones when they stop."""

from __future__ import annotations

import datetime as dt

import pytest

from mercado.plans import feed, relational
from mercado.sources import published

FIRST, SECOND = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 2, 8, 30, 0, 250)


def stamps(spark, target):
    clean = published.read_published(spark, target, "orders_clean")
    return [r[0] for r in clean.select("processed_at").distinct().collect()]


def test_a_stop_before_the_switch_keeps_the_old_tables(spark, odd_dir, tmp_path, monkeypatch):
    target = str(tmp_path / "out")
    run = relational.run_relational_job(spark, odd_dir, target, now=FIRST)
    assert stamps(spark, target) == [FIRST]
    assert run.counts["extracted"] == run.counts["transformed"] == run.counts["loaded"] > 0

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(published, "switch_version", stopped)
        with pytest.raises(KeyboardInterrupt):
            relational.run_relational_job(spark, odd_dir, target, now=SECOND)
    assert stamps(spark, target) == [FIRST]
    relational.run_relational_job(spark, odd_dir, target, now=SECOND)
    assert stamps(spark, target) == [SECOND]
    assert published.read_published(spark, target, "orders_clean").count() == run.counts["loaded"]


def test_nothing_is_readable_before_the_first_load(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        published.read_published(spark, str(tmp_path), "orders_clean")


def test_rejected_posts_are_counted_in_the_pass_that_drops_them(spark, odd_dir, tmp_path):
    posts, users = feed.read_feeds(spark, odd_dir)
    without_id = posts.where("id is null").count()
    run = feed.run_feed_job(spark, posts, users, str(tmp_path / "feed"))
    assert run.counts["posts_rejected"] == without_id > 0
    assert run.counts["posts_extracted"] == posts.count()


def test_processed_at_text_is_the_time_of_the_run(spark, odd_dir, tmp_path):
    posts, users = feed.read_feeds(spark, odd_dir)
    run = feed.run_feed_job(spark, posts, users, str(tmp_path / "feed"), "full", now=SECOND)
    assert [r[0] for r in feed.read_pedidos(spark, run).select("processed_at").distinct().collect()] == ["2024-01-02T08:30:00.000250"]
