"""Jobs against the DuckDB statements of what they return, on real and odd tables."""

import pytest

from moodmap.plans import place_jobs, post_jobs, reference_sql, report_jobs
from tests.compare import assert_same, duck

PAIRS = [
    (place_jobs.build_gazetteer, reference_sql.GAZETTEER_SQL),
    (place_jobs.locate_by_tags, reference_sql.LOCATE_BY_TAGS_SQL),
    (place_jobs.region_counts, reference_sql.REGION_COUNTS_SQL),
    (place_jobs.region_sentiment_counts, reference_sql.REGION_SENTIMENT_COUNTS_SQL),
    (place_jobs.region_sentiment_score, reference_sql.REGION_SENTIMENT_SCORE_SQL),
    (place_jobs.happiest_region_given_labels, reference_sql.HAPPIEST_REGION_GIVEN_LABELS_SQL),
    (place_jobs.region_by_month, reference_sql.REGION_BY_MONTH_SQL),
    (place_jobs.place_density, reference_sql.PLACE_DENSITY_SQL),
    (report_jobs.sentiment_by_month, reference_sql.SENTIMENT_BY_MONTH_SQL),
    (report_jobs.tag_counts, reference_sql.TAG_COUNTS_SQL),
    (report_jobs.tag_counts_by_sentiment, reference_sql.TAG_COUNTS_BY_SENTIMENT_SQL),
    (report_jobs.top_tags, reference_sql.TOP_TAGS_SQL),
    (post_jobs.latest_post_snapshots, reference_sql.LATEST_POST_SNAPSHOTS_SQL),
    (post_jobs.quarantine_invalid_posts, reference_sql.QUARANTINE_SQL),
    (post_jobs.encode_sentiment, reference_sql.ENCODE_SENTIMENT_SQL),
    (post_jobs.extract_month, reference_sql.EXTRACT_MONTH_SQL),
    (post_jobs.training_posts, reference_sql.TRAINING_POSTS_SQL),
    (post_jobs.unlabelled_posts, reference_sql.UNLABELLED_POSTS_SQL),
    (report_jobs.sentiment_counts, reference_sql.SENTIMENT_COUNTS_SQL),
    (report_jobs.monthly_volume, reference_sql.MONTHLY_VOLUME_SQL),
    (place_jobs.normalize_place_names, reference_sql.NORMALIZE_PLACE_NAMES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, data_root, folder_name, job, sql):
    import os
    folder = os.path.join(data_root, folder_name)
    assert_same(job(spark, folder), duck(folder), sql)
