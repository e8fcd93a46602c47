"""Every job with an oracle SQL statement matches it on the small and the dirty tables."""

import pytest

from cellpulse import jobs
from cellpulse.operators import buffers, filters, windows
from cellpulse.sources import statuses
from tests.oracle import assert_same, duck

CASES = {
    "read_posts": (jobs.read_posts, statuses.READ_POSTS_SQL),
    "geotagged_posts": (jobs.geotagged_posts, filters.GEOTAGGED_POSTS_SQL),
    "filter_bbox": (jobs.filter_bbox, filters.FILTER_BBOX_SQL),
    "assign_cell": (jobs.assign_cell, filters.ASSIGN_CELL_SQL),
    "filter_keywords": (jobs.filter_keywords, filters.FILTER_KEYWORDS_SQL),
    "validate_statuses": (jobs.validate_statuses, filters.VALIDATE_STATUSES_SQL),
    "window_posts": (jobs.window_posts, windows.WINDOW_POSTS_SQL),
    "window_cell_sizes": (jobs.window_cell_sizes, windows.WINDOW_CELL_SIZES_SQL),
    "window_deliveries": (jobs.window_deliveries, windows.WINDOW_DELIVERIES_SQL),
    "window_cell_count": (jobs.window_cell_count, windows.WINDOW_CELL_COUNT_SQL),
    "live_cell_count": (jobs.live_cell_count, windows.LIVE_CELL_COUNT_SQL),
    "cell_summaries": (jobs.cell_summaries, buffers.CELL_SUMMARIES_SQL),
    "drop_origin_cells": (jobs.drop_origin_cells, buffers.DROP_ORIGIN_CELLS_SQL),
    "cell_buffer": (jobs.cell_buffer, buffers.CELL_BUFFER_SQL),
    "cell_tombstones": (jobs.cell_tombstones, buffers.CELL_TOMBSTONES_SQL),
    "cell_centroid": (jobs.cell_centroid, buffers.CELL_CENTROID_SQL),
    "cell_text": (jobs.cell_text, buffers.CELL_TEXT_SQL),
    "expire_posts": (jobs.expire_posts, buffers.EXPIRE_POSTS_SQL),
    "max_buffer_per_cell": (jobs.max_buffer_per_cell, buffers.MAX_BUFFER_PER_CELL_SQL),
    "capped_cell_buffer": (jobs.capped_cell_buffer, buffers.CAPPED_CELL_BUFFER_SQL),
    "last_summary_per_slide": (jobs.last_summary_per_slide, buffers.LAST_SUMMARY_PER_SLIDE_SQL),
    "cell_activity_runs": (jobs.cell_activity_runs, buffers.CELL_ACTIVITY_RUNS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf_small, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_dirty_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
