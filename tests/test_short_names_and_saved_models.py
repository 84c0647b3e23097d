"""Short names among likely duplicates, applying a saved matcher, and the shared checkpoint folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from entitymerge.plans import jobs
from entitymerge.session import checkpoint_dir


def test_saved_matcher_is_applied(spark, data_root, scratch_dir):
    folder, model = f"{data_root}/sf0.001", f"{scratch_dir}/model"
    jobs.learned_match_train(spark, folder, model)
    scores = [r.p_same for r in jobs.learned_match_apply(spark, folder, model).collect()]
    assert scores and all(0 <= p <= 1 for p in scores)


def test_cluster_without_shared_folder_is_an_error():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default=None: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)
