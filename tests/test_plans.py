"""Physical-plan properties: pruning, pushdown, no Python evaluation, shuffles."""
from fieldwork.plans import incidents, songs
from fieldwork.sources.tables import read_table
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_song_extract_is_map_only(spark):
    p = plan(songs.songs_between(read_table(spark, data_dir("sf0.001"), "song_lines")))
    assert "Exchange" not in p and "Python" not in p


def test_year_filter_and_columns_reach_the_scan(spark):
    p = plan(incidents.top_block_prefixes(read_table(spark, data_dir("sf0.001"), "incidents")))
    assert "PushedFilters: [In(year" in p or "PushedFilters: [IsNotNull(year), In(year" in p
    assert "ReadSchema: struct<block:string,year:int>" in p


def test_aggregations_are_partial_before_shuffle(spark):
    p = plan(incidents.monthly_average_incidents(spark, data_dir("sf0.001")))
    assert p.count("HashAggregate") >= 4
