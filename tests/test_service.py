"""The service as a whole, and retraining."""

import pytest
from pyspark.sql import functions as F

from moodgauge.operators.model import ModelParams
from moodgauge.plans.model_jobs import retrain_and_promote_model
from moodgauge.plans.stream_jobs import relay_score_report_frozen, run_sentiment_service
from moodgauge.sources.tables import read_table
from moodgauge.streaming.scoring import scorer_in_use


def test_service_goes_on_after_a_stop(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "corpus_lines").where(F.col("file").startswith("stream_train/"))
    lines.select("line").write.text(str(tmp_path / "csv"))
    first, again = (
        sorted(run_sentiment_service(spark, sf0001, str(tmp_path / "csv"), str(tmp_path / "service")).collect()) for _ in range(2)
    )
    assert first and first == again
    frozen = relay_score_report_frozen(spark, sf0001).groupBy("keyword").agg(F.sum("total"))
    assert {row.keyword: row.keyword_total for row in first} == dict(frozen.collect())


@pytest.mark.parametrize("steps", [1, 1000])
def test_only_a_better_model_is_promoted(spark, sf0001, tmp_path, steps):
    registry = str(tmp_path / "models")
    row = retrain_and_promote_model(spark, sf0001, registry, ModelParams(max_iter=steps)).first()
    current, candidate = row[1] + row[2], row[3] + row[4]
    assert row.lines > 0 and row.promoted == (candidate < current)
    assert (scorer_in_use(spark, registry, None) is not None) == row.promoted
    again = retrain_and_promote_model(spark, sf0001, registry, ModelParams(max_iter=steps)).first()
    assert again[1] + again[2] == min(current, candidate) and not again.promoted
