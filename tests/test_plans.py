"""Physical-plan properties the library relies on to scale."""

from __future__ import annotations

import pytest

from tally.operators import bars, trades
from tally.plans import text_reports, trade_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df) -> set[str]:
    """Names of all columns that some exchange of the plan moves, except broadcasts."""
    moved, nodes = set(), [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        if node.nodeName() == "Exchange":
            moved |= {node.output().apply(i).name() for i in range(node.output().size())}
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return moved


@pytest.mark.parametrize(
    "report",
    [
        text_reports.average_word_length,
        text_reports.longest_word,
        text_reports.longest_words_top10,
        text_reports.top_latin_word,
        text_reports.russian_word_frequencies,
        text_reports.capitalized_words,
        text_reports.frequent_abbreviations,
        text_reports.frequent_names,
        text_reports.frequent_full_names,
        text_reports.vocabulary_approx_distinct,
        text_reports.latin_heavy_hitters,
        text_reports.abbreviation_occurrences,
        text_reports.name_occurrences,
        text_reports.article_word_stats,
        text_reports.article_length_distribution,
    ],
)
def test_reports_do_not_shuffle_the_dump_text(spark, sf001, report):
    assert not shuffled_columns(report(spark, sf001)) & {"line", "text", "pieces", "found"}


def test_article_bodies_shuffle_lines(spark, sf001):
    assert "line" in shuffled_columns(text_reports.article_bodies(spark, sf001))


@pytest.mark.parametrize(
    "report",
    [
        text_reports.article_line_assign,
        text_reports.word_occurrences,
        text_reports.frequent_full_names,
        trade_reports.late_trades,
        trade_reports.trading_gaps,
    ],
)
def test_no_single_partition_exchange(spark, sf001, report):
    assert "SinglePartition" not in plan_of(report(spark, sf001))


def test_lexicon_join_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(text_reports.name_occurrences(spark, sf001))


def test_date_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(trade_reports.missing_trade_days(spark, sf001))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date" in plan


def test_ordered_bars_use_a_range_partitioned_sort(spark, sf001):
    deduped = trades.dedup_trades(spark.read.parquet(f"{sf001}/spot_trades.parquet"))
    plan = plan_of(bars.order_bars(bars.candles(deduped, "1s")))
    assert "rangepartitioning" in plan


def test_word_counts_aggregate_map_side(spark, sf001):
    plan = plan_of(text_reports.russian_word_frequencies(spark, sf001))
    assert "partial_count" in plan
